-- Mean billed and Medicare-paid amounts per category as two series, by descending billed.
WITH g AS (
    SELECT diagnosis_category,
           CAST(SUM(avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(avg_medicare_payment) AS HUGEINT) AS md
    FROM claims
    GROUP BY diagnosis_category
), r AS (
    SELECT diagnosis_category,
           CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS billed_c,
           CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS medicare_c
    FROM g
), p AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY billed_c DESC NULLS LAST, diagnosis_category ASC NULLS FIRST) AS BIGINT) AS position
    FROM r
), s AS (
    SELECT position, diagnosis_category, 'Avg Billed' AS series, billed_c AS c FROM p
    UNION ALL
    SELECT position, diagnosis_category, 'Avg Medicare Paid' AS series, medicare_c AS c FROM p
)
SELECT position, diagnosis_category, series,
       CAST(c AS DOUBLE) / 100 AS amount,
       CAST(CASE WHEN c >= 0 THEN (2 * c + 100000) // 200000 ELSE (2 * c - 100000) // 200000 END AS BIGINT) AS amount_k
FROM s
ORDER BY position, series
