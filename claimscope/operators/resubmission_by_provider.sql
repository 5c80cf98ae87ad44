-- Rows, distinct claims, exact copies and corrected claims per submitting provider_id.
WITH v AS (
    SELECT provider_id, claim_id, submitted_at, COUNT(*) AS copies
    FROM claims GROUP BY provider_id, claim_id, submitted_at
), pc AS (
    SELECT provider_id, claim_id, SUM(copies) AS n_rows, COUNT(*) AS n_versions
    FROM v GROUP BY provider_id, claim_id
)
SELECT provider_id,
       CAST(SUM(n_rows) AS BIGINT) AS claim_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_claims,
       CAST(SUM(n_rows) - SUM(n_versions) AS BIGINT) AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS corrected_claims
FROM pc
GROUP BY provider_id
ORDER BY claim_rows DESC, provider_id ASC NULLS FIRST
