-- Total payments per state in millions and each state's share of all joined spend.
WITH g AS (
    SELECT p.state,
           CAST(SUM(c.avg_total_payments * c.total_discharges) * 100 AS HUGEINT) AS sn
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state
), h AS (
    SELECT state, sn, sn * 10000 AS qn, SUM(sn) OVER () AS qd FROM g
)
SELECT state,
       CAST(CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS DOUBLE) / 100 AS total_payments_M,
       CAST(CASE WHEN qd = 0 THEN NULL WHEN qn >= 0 THEN (2 * qn + qd) // (2 * qd) ELSE (2 * qn - qd) // (2 * qd) END AS DOUBLE) / 100 AS share_pct
FROM h
ORDER BY share_pct DESC NULLS LAST, state ASC NULLS FIRST
