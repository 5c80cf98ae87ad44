-- Each age group's share of all discharges to one place, with its rounded rate.
WITH g AS (
    SELECT patient_age_group,
           CAST(SUM(total_discharges) AS BIGINT) AS total_patients,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd
    FROM claims
    GROUP BY patient_age_group
), r AS (
    SELECT patient_age_group, total_patients,
           CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h,
           CAST(total_patients AS HUGEINT) * 1000 AS sn,
           CAST(SUM(total_patients) OVER () AS HUGEINT) AS sd
    FROM g
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY h DESC NULLS LAST, patient_age_group ASC NULLS FIRST) AS BIGINT) AS position,
       patient_age_group, total_patients,
       CAST(CASE WHEN sd = 0 THEN NULL WHEN sn >= 0 THEN (2 * sn + sd) // (2 * sd) ELSE (2 * sn - sd) // (2 * sd) END AS DOUBLE) / 10 AS share_pct,
       CAST(h AS DOUBLE) / 100 AS readmit_rate_pct
FROM r
ORDER BY position
