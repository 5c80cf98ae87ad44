-- Pooled readmission rate per state with its 95% Wilson score interval and the national rate.
WITH pv AS (
    SELECT c.provider_id, SUM(c.total_discharges) AS n, SUM(c.readmitted_30day) AS r
    FROM claims c WHERE c.provider_id IS NOT NULL GROUP BY c.provider_id
), g AS (
    SELECT p.state, CAST(SUM(pv.n) AS BIGINT) AS n, CAST(SUM(pv.r) AS BIGINT) AS r
    FROM pv JOIN providers p ON pv.provider_id = p.provider_id
    GROUP BY p.state
), w AS (
    SELECT *, CAST(r AS DOUBLE) / n AS p,
           CAST(1.96 AS DOUBLE) * CAST(1.96 AS DOUBLE) / n AS z2n,
           n > 0 AND r >= 0 AND r <= n AS valid,
           SUM(r) OVER () AS nat_r, SUM(n) OVER () AS nat_n
    FROM g
), b AS (
    SELECT *,
           CASE WHEN valid THEN (p + z2n / 2) / (1 + z2n)
                - CAST(1.96 AS DOUBLE) * sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n) END AS lo,
           CASE WHEN valid THEN (p + z2n / 2) / (1 + z2n)
                + CAST(1.96 AS DOUBLE) * sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n) END AS hi,
           CAST(nat_r AS DOUBLE) / nat_n AS nat_p,
           CAST(r AS HUGEINT) * 10000 AS rn, CAST(n AS HUGEINT) AS rd,
           CAST(nat_r AS HUGEINT) * 10000 AS nn, CAST(nat_n AS HUGEINT) AS nd
    FROM w
)
SELECT state, n AS total_patients, r AS total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct,
       round(lo * 100, 4) AS ci_low_pct,
       round(hi * 100, 4) AS ci_high_pct,
       CAST(CASE WHEN nd = 0 THEN NULL WHEN nn >= 0 THEN (2 * nn + nd) // (2 * nd) ELSE (2 * nn - nd) // (2 * nd) END AS DOUBLE) / 100 AS national_rate_pct,
       coalesce(nat_p < lo OR nat_p > hi, false) AS differs_from_national
FROM b
ORDER BY readmission_rate_pct DESC NULLS LAST, state ASC NULLS FIRST
