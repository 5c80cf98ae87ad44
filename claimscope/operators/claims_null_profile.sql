-- Rows, nulls and exact distinct non-null values for each claims column, in table order.
SELECT column_name, row_count, null_count, distinct_count FROM (
    SELECT 0 AS pos, 'claim_id' AS column_name, COUNT(*) AS row_count, COUNT(*) - COUNT(claim_id) AS null_count, COUNT(DISTINCT claim_id) AS distinct_count FROM claims
    UNION ALL SELECT 1, 'provider_id', COUNT(*), COUNT(*) - COUNT(provider_id), COUNT(DISTINCT provider_id) FROM claims
    UNION ALL SELECT 2, 'drg_code', COUNT(*), COUNT(*) - COUNT(drg_code), COUNT(DISTINCT drg_code) FROM claims
    UNION ALL SELECT 3, 'drg_description', COUNT(*), COUNT(*) - COUNT(drg_description), COUNT(DISTINCT drg_description) FROM claims
    UNION ALL SELECT 4, 'diagnosis_category', COUNT(*), COUNT(*) - COUNT(diagnosis_category), COUNT(DISTINCT diagnosis_category) FROM claims
    UNION ALL SELECT 5, 'total_discharges', COUNT(*), COUNT(*) - COUNT(total_discharges), COUNT(DISTINCT total_discharges) FROM claims
    UNION ALL SELECT 6, 'avg_covered_charges', COUNT(*), COUNT(*) - COUNT(avg_covered_charges), COUNT(DISTINCT avg_covered_charges) FROM claims
    UNION ALL SELECT 7, 'avg_total_payments', COUNT(*), COUNT(*) - COUNT(avg_total_payments), COUNT(DISTINCT avg_total_payments) FROM claims
    UNION ALL SELECT 8, 'avg_medicare_payment', COUNT(*), COUNT(*) - COUNT(avg_medicare_payment), COUNT(DISTINCT avg_medicare_payment) FROM claims
    UNION ALL SELECT 9, 'readmitted_30day', COUNT(*), COUNT(*) - COUNT(readmitted_30day), COUNT(DISTINCT readmitted_30day) FROM claims
    UNION ALL SELECT 10, 'patient_age_group', COUNT(*), COUNT(*) - COUNT(patient_age_group), COUNT(DISTINCT patient_age_group) FROM claims
    UNION ALL SELECT 11, 'discharge_year', COUNT(*), COUNT(*) - COUNT(discharge_year), COUNT(DISTINCT discharge_year) FROM claims
    UNION ALL SELECT 12, 'submitted_at', COUNT(*), COUNT(*) - COUNT(submitted_at), COUNT(DISTINCT submitted_at) FROM claims
)
ORDER BY pos
