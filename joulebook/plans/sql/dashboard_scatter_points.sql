SELECT year_filter, type_filter, report_id, site_energy, total_ghg, energy_star
FROM $dashboard_choices
QUALIFY row_number() OVER (PARTITION BY year_filter, type_filter ORDER BY report_id) <= 200
