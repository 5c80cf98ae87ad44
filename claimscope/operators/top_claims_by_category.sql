-- Per diagnosis category, the 10 claims with the highest per-discharge billed charge.
WITH best AS (
    SELECT claim_id,
           arg_max_null(diagnosis_category, (avg_covered_charges, submitted_at)) AS diagnosis_category,
           arg_max_null(provider_id, (avg_covered_charges, submitted_at)) AS provider_id,
           MAX(avg_covered_charges) AS avg_covered_charges
    FROM claims
    WHERE avg_covered_charges IS NOT NULL
    GROUP BY claim_id
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY diagnosis_category ORDER BY avg_covered_charges DESC, claim_id) AS BIGINT) AS rank
    FROM best
)
SELECT diagnosis_category, rank, claim_id, provider_id, avg_covered_charges
FROM r
WHERE rank <= 10
ORDER BY diagnosis_category ASC NULLS FIRST, rank
