-- Volume, pooled rate and billed and Medicare means per diagnosis-group code.
WITH g AS (
    SELECT drg_code,
           COUNT(DISTINCT claim_id) AS total_claims,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS BIGINT) AS total_readmissions,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(avg_medicare_payment) AS HUGEINT) AS md
    FROM claims
    GROUP BY drg_code
)
SELECT drg_code, total_claims, total_patients, total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct,
       CAST(CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS DOUBLE) / 100 AS avg_billed,
       CAST(CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS DOUBLE) / 100 AS avg_medicare_paid
FROM g
ORDER BY avg_billed DESC NULLS LAST, drg_code ASC NULLS FIRST
