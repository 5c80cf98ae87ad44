-- Failing claims rows with the sorted names of the domain rules they break.
WITH f AS (
    SELECT c.claim_id, c.submitted_at,
           list_sort(list_filter([
               CASE WHEN c.patient_age_group IS NULL OR c.patient_age_group NOT IN ('65-74', '75-84', '85+', 'Under 65') THEN 'bad_age_group' END,
               CASE WHEN c.avg_covered_charges < 0 OR c.avg_total_payments < 0 OR c.avg_medicare_payment < 0 THEN 'negative_amount' END,
               CASE WHEN c.avg_covered_charges IS NULL OR c.avg_total_payments IS NULL OR c.avg_medicare_payment IS NULL THEN 'null_amount' END,
               CASE WHEN c.provider_id IS NULL THEN 'null_provider_id' END,
               CASE WHEN c.readmitted_30day IS NULL THEN 'null_readmissions' END,
               CASE WHEN c.discharge_year IS NULL THEN 'null_year' END,
               CASE WHEN c.readmitted_30day > c.total_discharges THEN 'readmissions_exceed_discharges' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM drg_catalog d WHERE d.drg_code = c.drg_code) THEN 'unknown_drg_code' END,
               CASE WHEN c.provider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id) THEN 'unknown_provider' END,
               CASE WHEN c.total_discharges <= 0 THEN 'zero_discharges' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM claims c
)
SELECT claim_id, timezone('UTC', submitted_at) AS submitted_at, reasons FROM f WHERE len(reasons) > 0
