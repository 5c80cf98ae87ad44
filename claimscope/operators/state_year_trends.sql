-- Yearly payment and readmission trends per provider state.
WITH g AS (
    SELECT p.state, c.discharge_year,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.avg_total_payments * c.total_discharges) * 100 AS HUGEINT) AS sn,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(c.avg_medicare_payment) AS HUGEINT) AS md
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state, c.discharge_year
)
SELECT state, discharge_year, total_claims, total_patients,
       CAST(CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_payments_M,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_payment,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
FROM g
ORDER BY state ASC NULLS FIRST, discharge_year ASC NULLS FIRST
