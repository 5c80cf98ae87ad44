-- Rows of the flat extract per discharge year, null year included.
SELECT c.discharge_year, CAST(COUNT(*) AS BIGINT) AS row_count
FROM claims c JOIN providers p ON c.provider_id = p.provider_id
GROUP BY c.discharge_year
ORDER BY c.discharge_year ASC NULLS FIRST
