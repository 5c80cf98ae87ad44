-- Every provider with joined claims: attributes, volume, billed and Medicare means, pooled rate.
WITH g AS (
    SELECT c.provider_id,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(c.avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(c.avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(c.avg_medicare_payment) AS HUGEINT) AS md
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY c.provider_id
)
SELECT g.provider_id, p.provider_name, p.state, p.provider_type, p.bed_count,
       total_claims, total_patients,
       CAST(CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS DOUBLE) / 100 AS avg_billed,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_paid,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct
FROM g JOIN providers p ON g.provider_id = p.provider_id
ORDER BY avg_billed DESC NULLS LAST, g.provider_id
