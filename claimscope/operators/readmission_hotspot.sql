-- The state with the highest rounded rate, the mean of state rates and its excess.
WITH g AS (
    SELECT p.state,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state
), r AS (
    SELECT state, CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h
    FROM g
), m AS (
    SELECT r.*, CAST(SUM(h) OVER () AS HUGEINT) AS mn, CAST(COUNT(h) OVER () AS HUGEINT) AS md FROM r
), b AS (
    SELECT *, CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS mh FROM m
)
SELECT state,
       CAST(h AS DOUBLE) / 100 AS readmission_rate_pct,
       CAST(mh AS DOUBLE) / 100 AS mean_rate_pct,
       CAST(h - mh AS DOUBLE) / 100 AS excess_pts
FROM b
WHERE h IS NOT NULL
ORDER BY h DESC, state ASC NULLS FIRST
LIMIT 1
