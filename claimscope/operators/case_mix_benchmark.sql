-- Readmissions and charges of every provider against the averages of its own cases.
WITH cur AS (
    SELECT * FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1
), used AS (
    SELECT * FROM cur WHERE total_discharges > 0 AND provider_id IN (SELECT provider_id FROM providers)
), cells AS (
    SELECT drg_code, patient_age_group,
           sum(readmitted_30day)::DOUBLE / nullif(sum(total_discharges) FILTER (readmitted_30day IS NOT NULL), 0) AS rate,
           sum(avg_covered_charges * total_discharges)::DOUBLE
               / nullif(sum(total_discharges) FILTER (avg_covered_charges IS NOT NULL), 0) AS charge
    FROM used GROUP BY ALL
), sums AS (
    SELECT u.provider_id, sum(total_discharges)::BIGINT AS total_patients, coalesce(sum(readmitted_30day), 0)::BIGINT AS readmissions,
           coalesce(sum(total_discharges * rate) FILTER (readmitted_30day IS NOT NULL), 0)::DOUBLE AS expected_readmissions,
           coalesce(sum(avg_covered_charges * total_discharges), 0)::DOUBLE AS billed,
           coalesce(sum(total_discharges * charge) FILTER (avg_covered_charges IS NOT NULL), 0)::DOUBLE AS expected_billed
    FROM used u JOIN cells c ON u.drg_code IS NOT DISTINCT FROM c.drg_code AND u.patient_age_group IS NOT DISTINCT FROM c.patient_age_group
    GROUP BY u.provider_id
)
SELECT provider_id, total_patients, readmissions, expected_readmissions,
       readmissions / nullif(expected_readmissions, 0) AS readmission_ratio,
       billed / nullif(expected_billed, 0) AS billed_ratio
FROM sums
