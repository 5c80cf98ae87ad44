-- Current claims that match an earlier claim in provider, case, date and billed amount.
WITH c AS (
    SELECT *, avg_covered_charges * total_discharges AS billed FROM (
        SELECT * FROM claims QUALIFY ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY submitted_at DESC) = 1)
    WHERE avg_covered_charges > 0 AND total_discharges > 0
)
SELECT b.claim_id, b.provider_id, a.claim_id AS original_claim_id, (b.avg_total_payments * b.total_discharges)::DECIMAL(38, 2) AS total_payments
FROM c a JOIN c b
  ON a.provider_id = b.provider_id AND a.drg_code = b.drg_code AND a.patient_age_group = b.patient_age_group
 AND a.discharge_year = b.discharge_year AND (a.submitted_at, a.claim_id) < (b.submitted_at, b.claim_id)
 AND b.submitted_at - a.submitted_at <= INTERVAL 1440 HOUR
 AND abs(a.billed - b.billed) * 100 <= greatest(a.billed, b.billed)
QUALIFY ROW_NUMBER() OVER (PARTITION BY b.claim_id ORDER BY abs(a.billed - b.billed), a.submitted_at, a.claim_id) = 1
