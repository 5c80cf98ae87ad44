-- Billed and Medicare means, their exact gap and pooled rate per diagnosis category.
WITH g AS (
    SELECT diagnosis_category,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(avg_medicare_payment) AS HUGEINT) AS md
    FROM claims
    GROUP BY diagnosis_category
), h AS (
    SELECT *, bn * md - mn * bd AS gn, bd * md AS gd FROM g
)
SELECT diagnosis_category, total_patients,
       CAST(CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS DOUBLE) / 100 AS avg_billed,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_paid,
       CAST(CASE WHEN gd = 0 THEN NULL WHEN gn >= 0 THEN (2 * gn + gd) // (2 * gd) ELSE (2 * gn - gd) // (2 * gd) END AS DOUBLE) / 100 AS avg_cost_gap,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
FROM h
ORDER BY avg_billed DESC NULLS LAST, diagnosis_category ASC NULLS FIRST
