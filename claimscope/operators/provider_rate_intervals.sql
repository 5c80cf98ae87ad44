-- Each provider's pooled readmission rate with its 95% Wilson interval against its state's pooled rate.
WITH j AS (
    SELECT c.provider_id, p.state, c.total_discharges, c.readmitted_30day
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
), pv AS (
    SELECT provider_id, state, CAST(SUM(total_discharges) AS BIGINT) AS n,
           CAST(SUM(readmitted_30day) AS BIGINT) AS r
    FROM j GROUP BY provider_id, state
), st AS (
    SELECT state, SUM(r) AS sr, SUM(n) AS sd FROM pv GROUP BY state
), w AS (
    SELECT pv.*, st.sr, st.sd,
           CAST(pv.r AS DOUBLE) / pv.n AS p,
           CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE) / pv.n AS z2n,
           pv.n > 0 AND pv.r >= 0 AND pv.r <= pv.n AS valid,
           CAST(st.sr AS DOUBLE) / st.sd AS ps
    FROM pv JOIN st ON pv.state IS NOT DISTINCT FROM st.state
), b AS (
    SELECT *,
           CASE WHEN valid THEN (p + z2n / 2) / (1 + z2n)
                - CAST(1.96 AS DOUBLE) * sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n) END AS lo,
           CASE WHEN valid THEN (p + z2n / 2) / (1 + z2n)
                + CAST(1.96 AS DOUBLE) * sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n) END AS hi,
           CAST(r AS HUGEINT) * 10000 AS rn, CAST(n AS HUGEINT) AS rd,
           CAST(sr AS HUGEINT) * 10000 AS sn, CAST(sd AS HUGEINT) AS sdd
    FROM w
)
SELECT provider_id, state, n AS total_patients, r AS total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct,
       round(lo * 100, 4) AS ci_low_pct,
       round(hi * 100, 4) AS ci_high_pct,
       CAST(CASE WHEN sdd = 0 THEN NULL WHEN sn >= 0 THEN (2 * sn + sdd) // (2 * sdd) ELSE (2 * sn - sdd) // (2 * sdd) END AS DOUBLE) / 100 AS state_rate_pct,
       coalesce(lo > ps, false) AS above_state,
       coalesce(hi < ps, false) AS below_state
FROM b
ORDER BY ci_low_pct DESC NULLS LAST, provider_id
