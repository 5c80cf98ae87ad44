-- Every distinct version of every claim, with its validity and the columns it changed.
WITH once AS (
    SELECT * FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id, submitted_at) = 1
), v AS (
    SELECT o.*, ROW_NUMBER() OVER w AS version, LEAD(submitted_at) OVER w AS replaced_at, LAG(o) OVER w AS b
    FROM once o WINDOW w AS (PARTITION BY claim_id ORDER BY submitted_at)
)
SELECT claim_id, provider_id, drg_code, drg_description, diagnosis_category, total_discharges, avg_covered_charges,
       avg_total_payments, avg_medicare_payment, readmitted_30day, patient_age_group, discharge_year,
       timezone('UTC', submitted_at) AS submitted_at, version, timezone('UTC', replaced_at) AS replaced_at,
       CASE WHEN version = 1 THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN avg_covered_charges IS DISTINCT FROM b.avg_covered_charges THEN 'avg_covered_charges' END,
           CASE WHEN avg_medicare_payment IS DISTINCT FROM b.avg_medicare_payment THEN 'avg_medicare_payment' END,
           CASE WHEN avg_total_payments IS DISTINCT FROM b.avg_total_payments THEN 'avg_total_payments' END,
           CASE WHEN diagnosis_category IS DISTINCT FROM b.diagnosis_category THEN 'diagnosis_category' END,
           CASE WHEN discharge_year IS DISTINCT FROM b.discharge_year THEN 'discharge_year' END,
           CASE WHEN drg_code IS DISTINCT FROM b.drg_code THEN 'drg_code' END,
           CASE WHEN drg_description IS DISTINCT FROM b.drg_description THEN 'drg_description' END,
           CASE WHEN patient_age_group IS DISTINCT FROM b.patient_age_group THEN 'patient_age_group' END,
           CASE WHEN provider_id IS DISTINCT FROM b.provider_id THEN 'provider_id' END,
           CASE WHEN readmitted_30day IS DISTINCT FROM b.readmitted_30day THEN 'readmitted_30day' END,
           CASE WHEN total_discharges IS DISTINCT FROM b.total_discharges THEN 'total_discharges' END
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM v
