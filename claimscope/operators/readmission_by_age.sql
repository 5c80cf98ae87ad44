-- Discharges, readmissions, pooled rate and mean payment per age group as stored.
WITH g AS (
    SELECT patient_age_group,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS BIGINT) AS readmissions,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(avg_total_payments) * 100 AS HUGEINT) AS pn,
           CAST(COUNT(avg_total_payments) AS HUGEINT) AS pd
    FROM claims
    GROUP BY patient_age_group
)
SELECT patient_age_group, total_patients, readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmit_rate_pct,
       CAST(CASE WHEN pd = 0 THEN NULL WHEN pn >= 0 THEN (2 * pn + pd) // (2 * pd) ELSE (2 * pn - pd) // (2 * pd) END AS DOUBLE) / 100 AS avg_payment
FROM g
ORDER BY readmit_rate_pct DESC NULLS LAST, patient_age_group ASC NULLS FIRST
