-- Outcome of every claims row: repeats, superseded versions, and current claims that pass or fail the rules once conformed.
WITH sent AS (
    SELECT c.*, ROW_NUMBER() OVER (PARTITION BY claim_id, submitted_at) AS copy,
           DENSE_RANK() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) AS age
    FROM claims c
), fixed AS (
    SELECT s.*,
           CASE WHEN provider_id IN (SELECT provider_id FROM providers) THEN provider_id
                ELSE (SELECT p.provider_id FROM providers p WHERE p.provider_id = upper(trim(s.provider_id, E' \t\r\n'))) END AS known_provider,
           trim(patient_age_group, E' \t\r\n') AS age_group
    FROM sent s
), judged AS (
    SELECT total_discharges,
           coalesce(avg_total_payments * total_discharges, 0) AS spend,
           CASE WHEN copy > 1 THEN 'repeat'
                WHEN age > 1 THEN 'superseded'
                WHEN known_provider IS NOT NULL
                 AND drg_code IN (SELECT drg_code FROM drg_catalog)
                 AND least(avg_covered_charges, avg_total_payments, avg_medicare_payment) >= 0
                 AND avg_covered_charges IS NOT NULL AND avg_total_payments IS NOT NULL AND avg_medicare_payment IS NOT NULL
                 AND total_discharges > 0 AND readmitted_30day <= total_discharges
                 AND age_group IN ('65-74', '75-84', '85+', 'Under 65') AND discharge_year IS NOT NULL THEN 'published'
                ELSE 'quarantined' END AS outcome
    FROM fixed
), outcomes AS (
    SELECT unnest(['received', 'repeat', 'superseded', 'quarantined', 'published']) AS outcome
)
SELECT o.outcome,
       count(j.outcome) AS claim_rows,
       coalesce(sum(j.total_discharges), 0)::BIGINT AS total_discharges,
       coalesce(sum(j.spend), 0)::DECIMAL(38, 2) AS total_payments
FROM outcomes o LEFT JOIN judged j ON o.outcome = 'received' OR o.outcome = j.outcome
GROUP BY o.outcome
