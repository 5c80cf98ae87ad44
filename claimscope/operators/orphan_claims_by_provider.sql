-- Orphan claims per unmatched provider_id, flagging ids that match once trimmed and upper-cased.
WITH o AS (
    SELECT c.provider_id, c.claim_id, c.total_discharges
    FROM claims c
    WHERE c.provider_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
), g AS (
    SELECT provider_id,
           CAST(COUNT(*) AS BIGINT) AS claim_rows,
           CAST(COUNT(DISTINCT claim_id) AS BIGINT) AS distinct_claims,
           CAST(SUM(total_discharges) AS BIGINT) AS total_discharges
    FROM o GROUP BY provider_id
)
SELECT provider_id, claim_rows, distinct_claims, total_discharges,
       EXISTS (SELECT 1 FROM providers p
               WHERE p.provider_id = upper(regexp_replace(g.provider_id, '^\s+|\s+$', '', 'g'))) AS matches_after_cleanup
FROM g
ORDER BY claim_rows DESC, provider_id
