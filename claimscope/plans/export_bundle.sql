-- Row counts of the six BI datasets: flat extract and five summaries.
WITH j AS (
    SELECT c.*, p.state, p.provider_type
    FROM claims c JOIN providers p ON c.provider_id = p.provider_id
)
SELECT * FROM (VALUES
    ('claims_flat', 'Claims_Flat', (SELECT CAST(COUNT(*) AS BIGINT) FROM j)),
    ('summary_by_state', 'By_State', (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT state FROM j GROUP BY state))),
    ('summary_by_diagnosis', 'By_Diagnosis', (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT diagnosis_category FROM claims GROUP BY diagnosis_category))),
    ('summary_by_provider', 'By_Provider_Type', (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT provider_type FROM j GROUP BY provider_type))),
    ('summary_by_age', 'By_Age_Group', (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT patient_age_group FROM claims GROUP BY patient_age_group))),
    ('summary_by_year', 'By_Year', (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT discharge_year FROM claims GROUP BY discharge_year)))
) AS t(dataset, sheet_name, row_count)
