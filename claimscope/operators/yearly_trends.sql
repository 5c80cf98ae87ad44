-- Discharges, total payments in millions, mean Medicare payment and pooled rate per year.
WITH g AS (
    SELECT discharge_year,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(avg_total_payments * total_discharges) * 100 AS HUGEINT) AS sn,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(avg_medicare_payment) AS HUGEINT) AS md
    FROM claims
    GROUP BY discharge_year
)
SELECT discharge_year, total_patients,
       CAST(CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_payments_M,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_payment,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
FROM g
ORDER BY discharge_year ASC NULLS FIRST
