-- Discharge-weighted share of total payments covered by Medicare, per diagnosis category.
WITH g AS (
    SELECT diagnosis_category,
           CAST(SUM(CASE WHEN avg_medicare_payment IS NOT NULL AND avg_total_payments IS NOT NULL
                         THEN avg_medicare_payment * total_discharges END) * 100 AS HUGEINT) AS mn,
           CAST(SUM(CASE WHEN avg_medicare_payment IS NOT NULL AND avg_total_payments IS NOT NULL
                         THEN avg_total_payments * total_discharges END) * 100 AS HUGEINT) AS pn
    FROM claims
    GROUP BY diagnosis_category
), h AS (
    SELECT *, mn * 10000 AS qn FROM g
)
SELECT diagnosis_category,
       CAST(CASE WHEN mn >= 0 THEN (2 * mn + 1000000) // 2000000 ELSE (2 * mn - 1000000) // 2000000 END AS DOUBLE) / 100 AS medicare_M,
       CAST(CASE WHEN pn >= 0 THEN (2 * pn + 1000000) // 2000000 ELSE (2 * pn - 1000000) // 2000000 END AS DOUBLE) / 100 AS payments_M,
       CAST(CASE WHEN pn = 0 THEN NULL WHEN qn >= 0 THEN (2 * qn + pn) // (2 * pn) ELSE (2 * qn - pn) // (2 * pn) END AS DOUBLE) / 100 AS medicare_share_pct
FROM h
ORDER BY medicare_share_pct DESC NULLS LAST, diagnosis_category ASC NULLS FIRST
