-- Claim ids carried by more than one claims row, with their row counts.
SELECT claim_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM claims GROUP BY claim_id HAVING COUNT(*) > 1
ORDER BY claim_id
