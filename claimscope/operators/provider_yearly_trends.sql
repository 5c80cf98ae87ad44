-- Per provider and discharge year: claims, discharges, payments in millions and pooled rate.
WITH g AS (
    SELECT c.provider_id, c.discharge_year,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.avg_total_payments * c.total_discharges) * 100 AS HUGEINT) AS sn,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd
    FROM claims c
    WHERE c.provider_id IS NOT NULL
    GROUP BY c.provider_id, c.discharge_year
)
SELECT g.provider_id, p.state, g.discharge_year, total_claims, total_patients,
       CAST(CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_payments_M,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
FROM g JOIN providers p ON g.provider_id = p.provider_id
ORDER BY g.provider_id, g.discharge_year ASC NULLS FIRST
