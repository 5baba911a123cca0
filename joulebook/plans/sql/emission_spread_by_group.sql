WITH points AS (
    SELECT unnest(['score_band', 'age_group', 'primary_property_type', 'council_district',
                   'type_intensity', 'neighborhood_intensity', 'era_intensity']) AS chart,
           unnest([CASE WHEN energy_star < 0 THEN NULL WHEN energy_star <= 50 THEN 'low'
                        WHEN energy_star <= 75 THEN 'middle' WHEN energy_star <= 100 THEN 'high' END,
                   age_group, primary_property_type, council_district::VARCHAR,
                   primary_property_type, neighborhood, era]) AS label,
           unnest([total_ghg, total_ghg, total_ghg, total_ghg, ghg_intensity, ghg_intensity, ghg_intensity]) AS x
    FROM $dated_reports
)
FROM $box_figures
