-- Readmission volume and pooled rate at state-and-type, state and overall levels.
WITH j AS (
    SELECT p.state, p.provider_type, c.claim_id, c.total_discharges, c.readmitted_30day
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
), g AS (
    SELECT CASE GROUPING(state, provider_type) WHEN 0 THEN 'state_type' WHEN 1 THEN 'state' ELSE 'all' END AS level,
           state, provider_type,
           COUNT(DISTINCT claim_id) AS total_claims,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS BIGINT) AS total_readmissions,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd
    FROM j
    GROUP BY ROLLUP (state, provider_type)
)
SELECT level, state, provider_type, total_claims, total_patients, total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct
FROM g
ORDER BY level DESC, state ASC NULLS FIRST, provider_type ASC NULLS FIRST
