-- Readmission volume, pooled rate and mean payment per provider state, exact rounding.
WITH g AS (
    SELECT p.state,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.readmitted_30day) AS BIGINT) AS total_readmissions,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_total_payments) * 100 AS HUGEINT) AS pn,
           CAST(COUNT(c.avg_total_payments) AS HUGEINT) AS pd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state
)
SELECT state, total_claims, total_patients, total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct,
       CAST(CASE WHEN pd = 0 THEN NULL WHEN pn >= 0 THEN (2 * pn + pd) // (2 * pd) ELSE (2 * pn - pd) // (2 * pd) END AS DOUBLE) / 100 AS avg_payment
FROM g
ORDER BY readmission_rate_pct DESC NULLS LAST, state ASC NULLS FIRST
