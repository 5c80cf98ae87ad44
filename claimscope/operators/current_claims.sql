-- The latest submission of every claim_id, all columns unchanged.
SELECT claim_id, provider_id, drg_code, drg_description, diagnosis_category, total_discharges,
       avg_covered_charges, avg_total_payments, avg_medicare_payment, readmitted_30day,
       patient_age_group, discharge_year, timezone('UTC', submitted_at) AS submitted_at
FROM claims
QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1
