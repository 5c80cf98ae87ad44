-- The discharge year with the highest rounded total payments in millions; ties to the earlier year.
WITH g AS (
    SELECT discharge_year,
           CAST(SUM(avg_total_payments * total_discharges) * 100 AS HUGEINT) AS sn
    FROM claims
    GROUP BY discharge_year
), r AS (
    SELECT discharge_year,
           CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS ph
    FROM g
)
SELECT discharge_year, CAST(ph AS DOUBLE) / 100 AS total_payments_M
FROM r
WHERE ph IS NOT NULL
ORDER BY ph DESC, discharge_year ASC NULLS FIRST
LIMIT 1
