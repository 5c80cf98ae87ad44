-- The whole claims table, values unchanged.
SELECT claim_id, provider_id, drg_code, drg_description, diagnosis_category, total_discharges,
       avg_covered_charges, avg_total_payments, avg_medicare_payment, readmitted_30day,
       patient_age_group, discharge_year, timezone('UTC', submitted_at) AS submitted_at
FROM claims
