-- Each provider's pooled readmission rate against its state's pooled rate.
WITH j AS (
    SELECT c.provider_id, p.state, c.total_discharges, c.readmitted_30day
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
), pv AS (
    SELECT provider_id, state,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd
    FROM j GROUP BY provider_id, state
), st AS (
    SELECT state,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS sn,
           CAST(SUM(total_discharges) AS HUGEINT) AS sd
    FROM j GROUP BY state
), x AS (
    SELECT pv.provider_id, pv.state, pv.total_patients,
           CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS ph,
           CASE WHEN sd = 0 THEN NULL WHEN sn >= 0 THEN (2 * sn + sd) // (2 * sd) ELSE (2 * sn - sd) // (2 * sd) END AS sh
    FROM pv JOIN st ON pv.state IS NOT DISTINCT FROM st.state
)
SELECT provider_id, state, total_patients,
       CAST(ph AS DOUBLE) / 100 AS readmit_rate_pct,
       CAST(sh AS DOUBLE) / 100 AS state_rate_pct,
       CAST(ph - sh AS DOUBLE) / 100 AS excess_pts
FROM x
ORDER BY excess_pts DESC NULLS LAST, provider_id
