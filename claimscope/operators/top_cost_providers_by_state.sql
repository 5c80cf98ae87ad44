-- Within each state, the 3 providers with the highest mean billed charge.
WITH g AS (
    SELECT c.provider_id,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(c.avg_covered_charges) AS HUGEINT) AS bd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY c.provider_id
), m AS (
    SELECT g.provider_id, p.provider_name, p.state, p.provider_type, total_claims, total_patients,
           CAST(CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS DOUBLE) / 100 AS avg_billed,
           CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
    FROM g JOIN providers p ON g.provider_id = p.provider_id
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY state ORDER BY avg_billed DESC NULLS LAST, provider_id) AS BIGINT) AS rank
    FROM m
)
SELECT state, rank, provider_id, provider_name, provider_type, total_claims, total_patients, avg_billed, readmit_rate_pct
FROM r
WHERE rank <= 3
ORDER BY state ASC NULLS FIRST, rank
