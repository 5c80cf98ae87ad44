-- The providers table as it reads back from its CSV export: unchanged.
SELECT provider_id, provider_name, state, provider_type, bed_count FROM providers
