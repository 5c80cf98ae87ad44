-- Claims rows whose non-null provider_id matches no provider exactly.
SELECT c.claim_id, c.provider_id
FROM claims c
WHERE c.provider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = c.provider_id)
