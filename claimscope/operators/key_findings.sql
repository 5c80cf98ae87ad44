-- The seven headline findings, each picked from rounded report values.
WITH st AS (
    SELECT p.state,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.state
), st_r AS (
    SELECT state, CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h
    FROM st
), st_m AS (
    SELECT st_r.*, CAST(SUM(h) OVER () AS HUGEINT) AS mn, CAST(COUNT(h) OVER () AS HUGEINT) AS md FROM st_r
), st_b AS (
    SELECT *, CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS mh FROM st_m
), st_t AS (
    SELECT *, CASE WHEN mh >= 0 THEN (2 * mh + 10) // 20 ELSE (2 * mh - 10) // 20 END AS mt FROM st_b
), f1 AS (
    SELECT 1 AS position, 'readmission_hotspot' AS finding, state AS subject, CAST(h AS DOUBLE) / 100 AS value,
           (CASE WHEN mt < 0 THEN '-' ELSE '' END) || CAST(abs(mt) // 10 AS VARCHAR) || '.' || CAST(abs(mt) % 10 AS VARCHAR) AS detail
    FROM st_t WHERE h IS NOT NULL ORDER BY h DESC, state ASC NULLS FIRST LIMIT 1
), dg AS (
    SELECT diagnosis_category,
           CAST(SUM(avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(avg_covered_charges) AS HUGEINT) AS bd,
           CAST(SUM(avg_medicare_payment) * 100 AS HUGEINT) AS mn,
           CAST(COUNT(avg_medicare_payment) AS HUGEINT) AS md
    FROM claims GROUP BY diagnosis_category
), dg_h AS (
    SELECT *, bn * md - mn * bd AS gn, bd * md AS gd FROM dg
), dg_r AS (
    SELECT diagnosis_category,
           CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS billed_c,
           CASE WHEN md = 0 THEN NULL WHEN mn >= 0 THEN (2 * mn + md) // (2 * md) ELSE (2 * mn - md) // (2 * md) END AS medicare_c,
           CASE WHEN gd = 0 THEN NULL WHEN gn >= 0 THEN (2 * gn + gd) // (2 * gd) ELSE (2 * gn - gd) // (2 * gd) END AS gap_c
    FROM dg_h
), dg_d AS (
    SELECT *,
           CASE WHEN medicare_c >= 0 THEN (2 * medicare_c + 100) // 200 ELSE (2 * medicare_c - 100) // 200 END AS medicare_d,
           CASE WHEN gap_c >= 0 THEN (2 * gap_c + 100) // 200 ELSE (2 * gap_c - 100) // 200 END AS gap_d
    FROM dg_r
), f2 AS (
    SELECT 2 AS position, 'costliest_diagnosis' AS finding, diagnosis_category AS subject, CAST(billed_c AS DOUBLE) / 100 AS value,
           'Medicare payment ' || (CASE WHEN medicare_d IS NULL THEN NULL ELSE '$' || format('{:,}', CAST(medicare_d AS BIGINT)) END)
           || '; cost gap ' || (CASE WHEN gap_d IS NULL THEN NULL ELSE '$' || format('{:,}', CAST(gap_d AS BIGINT)) END) AS detail
    FROM dg_d WHERE billed_c IS NOT NULL ORDER BY billed_c DESC, diagnosis_category ASC NULLS FIRST LIMIT 1
), pt AS (
    SELECT p.provider_type,
           CAST(SUM(c.readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(c.total_discharges) AS HUGEINT) AS rd,
           CAST(SUM(c.avg_covered_charges) * 100 AS HUGEINT) AS bn,
           CAST(COUNT(c.avg_covered_charges) AS HUGEINT) AS bd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
    GROUP BY p.provider_type
), pt_r AS (
    SELECT provider_type,
           CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h,
           CASE WHEN bd = 0 THEN NULL WHEN bn >= 0 THEN (2 * bn + bd) // (2 * bd) ELSE (2 * bn - bd) // (2 * bd) END AS charges_c
    FROM pt
), f3 AS (
    SELECT 3 AS position, 'best_provider_type' AS finding, provider_type AS subject, CAST(h AS DOUBLE) / 100 AS value, CAST(NULL AS VARCHAR) AS detail
    FROM pt_r WHERE h IS NOT NULL ORDER BY h ASC, charges_c DESC NULLS LAST, provider_type ASC NULLS FIRST LIMIT 1
), yr AS (
    SELECT discharge_year,
           CAST(SUM(avg_total_payments * total_discharges) * 100 AS HUGEINT) AS sn
    FROM claims GROUP BY discharge_year
), yr_r AS (
    SELECT discharge_year, CASE WHEN sn >= 0 THEN (2 * sn + 1000000) // 2000000 ELSE (2 * sn - 1000000) // 2000000 END AS ph FROM yr
), f4 AS (
    SELECT 4 AS position, 'peak_payment_year' AS finding, CAST(discharge_year AS VARCHAR) AS subject, CAST(ph AS DOUBLE) / 100 AS value, CAST(NULL AS VARCHAR) AS detail
    FROM yr_r WHERE ph IS NOT NULL ORDER BY ph DESC, discharge_year ASC NULLS FIRST LIMIT 1
), f5 AS (
    SELECT 5 AS position, 'worst_provider_type' AS finding, provider_type AS subject, CAST(h AS DOUBLE) / 100 AS value, CAST(NULL AS VARCHAR) AS detail
    FROM pt_r WHERE h IS NOT NULL ORDER BY h DESC, charges_c DESC NULLS LAST, provider_type ASC NULLS FIRST LIMIT 1
), f6 AS (
    SELECT 6 AS position, 'top_billing_provider_type' AS finding, provider_type AS subject, CAST(charges_c AS DOUBLE) / 100 AS value, CAST(NULL AS VARCHAR) AS detail
    FROM pt_r WHERE charges_c IS NOT NULL ORDER BY charges_c DESC, provider_type ASC NULLS FIRST LIMIT 1
), ag AS (
    SELECT patient_age_group,
           CAST(SUM(readmitted_30day) AS HUGEINT) * 10000 AS rn,
           CAST(SUM(total_discharges) AS HUGEINT) AS rd
    FROM claims GROUP BY patient_age_group
), ag_r AS (
    SELECT patient_age_group, CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS h FROM ag
), f7 AS (
    SELECT 7 AS position, 'highest_risk_age_group' AS finding, patient_age_group AS subject, CAST(h AS DOUBLE) / 100 AS value, CAST(NULL AS VARCHAR) AS detail
    FROM ag_r WHERE h IS NOT NULL ORDER BY h DESC, patient_age_group ASC NULLS FIRST LIMIT 1
), u AS (
    SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3 UNION ALL SELECT * FROM f4
    UNION ALL SELECT * FROM f5 UNION ALL SELECT * FROM f6 UNION ALL SELECT * FROM f7
)
SELECT CAST(position AS BIGINT) AS position, finding, subject, value, detail
FROM u
ORDER BY position
