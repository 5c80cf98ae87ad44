-- One row per joined claims row with provider attributes, per-claim gap and rate.
WITH j AS (
    SELECT c.*, p.provider_name, p.state, p.provider_type, p.bed_count,
           CAST(c.readmitted_30day AS HUGEINT) * 10000 AS rn,
           CAST(c.total_discharges AS HUGEINT) AS rd
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
)
SELECT claim_id, drg_code, drg_description, diagnosis_category, total_discharges,
       avg_covered_charges, avg_total_payments, avg_medicare_payment,
       CAST(avg_covered_charges - avg_medicare_payment AS DOUBLE) AS cost_gap,
       CAST(CASE WHEN rd = 0 THEN NULL WHEN rn >= 0 THEN (2 * rn + rd) // (2 * rd) ELSE (2 * rn - rd) // (2 * rd) END AS DOUBLE) / 100 AS readmission_rate_pct,
       readmitted_30day, patient_age_group, discharge_year,
       provider_id, provider_name, state, provider_type, bed_count
FROM j
ORDER BY claim_id
