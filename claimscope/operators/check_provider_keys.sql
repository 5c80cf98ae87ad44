-- Provider ids carried by more than one providers row, with their row counts.
SELECT provider_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM providers GROUP BY provider_id HAVING COUNT(*) > 1
ORDER BY provider_id
