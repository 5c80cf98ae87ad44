-- Rate per provider type with a one-place percent label, in the provider-type report's order.
WITH g AS (
    SELECT p.provider_type,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(c.avg_covered_charges) AS HUGEINT) AS bd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.provider_type
), r AS (
    SELECT provider_type,
           CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h,
           CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS charges_c
    FROM g
), t AS (
    SELECT *, CASE WHEN h >= 0 THEN (2 * h + 10) // 20 ELSE (2 * h - 10) // 20 END AS tenths FROM r
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY charges_c DESC NULLS LAST, provider_type ASC NULLS FIRST) AS BIGINT) AS position,
       provider_type,
       CAST(h AS DOUBLE) / 100 AS readmit_rate_pct,
       CASE WHEN tenths IS NULL THEN NULL
            ELSE (CASE WHEN tenths < 0 THEN '-' ELSE '' END) || CAST(abs(tenths) // 10 AS VARCHAR) || '.' || CAST(abs(tenths) % 10 AS VARCHAR) || '%' END AS label
FROM t
ORDER BY position
