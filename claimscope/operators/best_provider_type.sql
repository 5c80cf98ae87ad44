-- The provider type with the lowest rounded rate; ties to higher mean charges, then lower type.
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
)
SELECT provider_type, CAST(h AS DOUBLE) / 100 AS readmit_rate_pct
FROM r
WHERE h IS NOT NULL
ORDER BY h ASC, charges_c DESC NULLS LAST, provider_type ASC NULLS FIRST
LIMIT 1
