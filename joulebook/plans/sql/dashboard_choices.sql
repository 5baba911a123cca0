-- Each dashboard row once per filter choice that it matches.
SELECT *, unnest(list_distinct(['All', type])) AS type_filter
FROM (
    SELECT report_id, floor(coalesce(year_built, 0))::BIGINT AS year, unnest(['All', year::VARCHAR]) AS year_filter,
           coalesce(nullif(primary_property_type, ''), 'Other') AS type,
           coalesce(nullif(neighborhood, ''), 'Unknown') AS neighborhood, latitude, longitude, total_ghg,
           coalesce(COLUMNS(['site_energy', 'energy_star', 'elec_kbtu', 'gas_kbtu']), 0)
    FROM $clean_reports WHERE latitude != 0 AND longitude != 0 AND total_ghg > 0
)
