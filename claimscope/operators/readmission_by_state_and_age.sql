-- Readmission volume and pooled rate per provider state and age group.
WITH g AS (
    SELECT p.state, c.patient_age_group,
           COUNT(DISTINCT c.claim_id) AS total_claims,
           CAST(SUM(c.total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(c.readmitted_30day) AS BIGINT) AS total_readmissions,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state, c.patient_age_group
)
SELECT state, patient_age_group, total_claims, total_patients, total_readmissions,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct
FROM g
ORDER BY state ASC NULLS FIRST, readmission_rate_pct DESC NULLS LAST, patient_age_group ASC NULLS FIRST
