-- Rows per discharge year, rows arriving over 100 days after the year, their share and the longest lag.
WITH l AS (
    SELECT discharge_year,
           CAST(timezone('UTC', submitted_at) AS DATE) - make_date(CAST(discharge_year + 1 AS INTEGER), 1, 1) AS lag_days
    FROM claims
), g AS (
    SELECT discharge_year,
           CAST(COUNT(*) AS BIGINT) AS claim_rows,
           CAST(COUNT(*) FILTER (WHERE lag_days > 100) AS BIGINT) AS late_rows,
           CAST(MAX(lag_days) AS BIGINT) AS max_lag_days
    FROM l GROUP BY discharge_year
), r AS (
    SELECT *, CAST(late_rows AS HUGEINT) * 10000 AS n, CAST(claim_rows AS HUGEINT) AS d FROM g
)
SELECT discharge_year, claim_rows, late_rows,
       CAST(CASE WHEN d = 0 THEN NULL WHEN n >= 0 THEN (2 * n + d) // (2 * d) ELSE (2 * n - d) // (2 * d) END AS DOUBLE) / 100 AS late_share_pct,
       max_lag_days
FROM r
ORDER BY discharge_year ASC NULLS FIRST
