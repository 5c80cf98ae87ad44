-- The whole providers table, values unchanged.
SELECT provider_id, provider_name, state, provider_type, bed_count FROM providers
