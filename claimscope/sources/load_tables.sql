-- Row counts and repeated-key counts of both tables; loaded only when no key repeats.
WITH p AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
           CAST((SELECT COUNT(*) FROM (SELECT provider_id FROM providers GROUP BY provider_id HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys
    FROM providers
), c AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
           CAST((SELECT COUNT(*) FROM (SELECT claim_id FROM claims GROUP BY claim_id HAVING COUNT(*) > 1)) AS BIGINT) AS duplicate_keys
    FROM claims
), ok AS (
    SELECT (SELECT duplicate_keys FROM p) = 0 AND (SELECT duplicate_keys FROM c) = 0 AS loaded
)
SELECT 'providers' AS table_name, p.row_count, p.duplicate_keys, ok.loaded FROM p, ok
UNION ALL
SELECT 'claims' AS table_name, c.row_count, c.duplicate_keys, ok.loaded FROM c, ok
