WITH incoming AS (FROM building_reports),
     scores AS (SELECT report_id, 'z_' || variable AS name, z FROM $log_zscores)
FROM (
    PIVOT scores
    ON name IN ('z_site_energy', 'z_site_energy_wn', 'z_total_ghg', 'z_site_eui_wn', 'z_source_eui',
                'z_source_eui_wn', 'z_elec_kwh', 'z_elec_kbtu')
    USING max(z)
)
JOIN (SELECT report_id, (count(*) FILTER (abs(z) > 4))::INT AS extreme_count FROM scores GROUP BY ALL)
     USING (report_id)
