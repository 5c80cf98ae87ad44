-- Year-over-year change in total payments and pooled readmission rate.
WITH g AS (
    SELECT discharge_year,
           CAST(SUM(avg_total_payments * total_discharges) * 100 AS HUGEINT) AS sn,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd
    FROM claims
    WHERE discharge_year IS NOT NULL
    GROUP BY discharge_year
), r AS (
    SELECT discharge_year,
           CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS ph,
           CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h
    FROM g
), l AS (
    SELECT *, LAG(ph) OVER (ORDER BY discharge_year) AS prev_ph, LAG(h) OVER (ORDER BY discharge_year) AS prev_h FROM r
), c AS (
    SELECT *, (ph - prev_ph) * 10000 AS qn FROM l
)
SELECT discharge_year,
       CAST(ph AS DOUBLE) / 100 AS total_payments_M,
       CAST(ph - prev_ph AS DOUBLE) / 100 AS payments_change_M,
       CAST(CASE WHEN prev_ph = 0 THEN NULL WHEN qn >= 0 THEN (2 * qn + prev_ph) // (2 * prev_ph) ELSE (2 * qn - prev_ph) // (2 * prev_ph) END AS DOUBLE) / 100 AS payments_change_pct,
       CAST(h AS DOUBLE) / 100 AS readmit_rate_pct,
       CAST(h - prev_h AS DOUBLE) / 100 AS readmit_rate_change_pts
FROM c
ORDER BY discharge_year
