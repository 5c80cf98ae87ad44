-- Providers against their state's pooled rate, with a binomial standard score.
WITH j AS (
    SELECT c.provider_id, p.state, c.total_discharges, c.readmitted_30day
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
), pv AS (
    SELECT provider_id, state, CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS BIGINT) AS readm
    FROM j GROUP BY provider_id, state
), st AS (
    SELECT state, SUM(readm) AS sr, SUM(total_patients) AS sd FROM pv GROUP BY state
), x AS (
    SELECT pv.*, st.sr, st.sd,
           CAST(pv.readm AS DOUBLE) / pv.total_patients AS pp,
           CAST(st.sr AS DOUBLE) / st.sd AS ps
    FROM pv JOIN st ON pv.state IS NOT DISTINCT FROM st.state
), z AS (
    SELECT *, sqrt(ps * (1.0 - ps) / total_patients) AS se,
           CAST(readm AS HUGEINT) * 10000 AS rn, CAST(total_patients AS HUGEINT) AS rd,
           CAST(sr AS HUGEINT) * 10000 AS sn, CAST(sd AS HUGEINT) AS sdd
    FROM x
), s AS (
    SELECT *, CASE WHEN total_patients > 0 AND se > 0 THEN (pp - ps) / se END AS score FROM z
)
SELECT provider_id, state, total_patients,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct,
       CAST(CASE WHEN sdd = 0 THEN NULL WHEN sn >= 0 THEN (2 * sn + sdd) // (2 * sdd) ELSE (2 * sn - sdd) // (2 * sdd) END AS DOUBLE) / 100 AS state_rate_pct,
       round(score, 4) AS z_score,
       coalesce(score > 3.0, false) AS flagged
FROM s
ORDER BY z_score DESC NULLS LAST, provider_id
