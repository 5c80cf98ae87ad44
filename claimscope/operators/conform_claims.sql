-- Current claims with repairable provider ids, age groups and diagnosis texts put right.
WITH cur AS (
    SELECT * FROM claims
    QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1
), fixed AS (
    SELECT c.* REPLACE (timezone('UTC', c.submitted_at) AS submitted_at),
           CASE WHEN NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
                THEN coalesce((SELECT p.provider_id FROM providers p
                               WHERE p.provider_id = upper(trim(c.provider_id, E' \t\r\n'))), c.provider_id)
                ELSE c.provider_id END AS new_provider,
           trim(c.patient_age_group, E' \t\r\n') AS new_age,
           coalesce(c.drg_description, (SELECT d.drg_description FROM drg_catalog d WHERE d.drg_code = c.drg_code)) AS new_text,
           coalesce(c.diagnosis_category, (SELECT d.diagnosis_category FROM drg_catalog d WHERE d.drg_code = c.drg_code)) AS new_category
    FROM cur c
)
SELECT claim_id, new_provider AS provider_id, drg_code, new_text AS drg_description, new_category AS diagnosis_category,
       total_discharges, avg_covered_charges, avg_total_payments, avg_medicare_payment, readmitted_30day,
       new_age AS patient_age_group, discharge_year, submitted_at,
       list_filter([
           CASE WHEN new_category IS DISTINCT FROM diagnosis_category THEN 'diagnosis_category' END,
           CASE WHEN new_text IS DISTINCT FROM drg_description THEN 'drg_description' END,
           CASE WHEN new_age IS DISTINCT FROM patient_age_group THEN 'patient_age_group' END,
           CASE WHEN new_provider IS DISTINCT FROM provider_id THEN 'provider_id' END
       ], lambda x: x IS NOT NULL) AS repairs
FROM fixed
