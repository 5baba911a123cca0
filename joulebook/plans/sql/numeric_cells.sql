-- The 27 numeric measures in long form, nulls included.
FROM (
    SELECT report_id, COLUMNS([
        'data_year', 'council_district', 'latitude', 'longitude', 'year_built', 'n_buildings', 'n_floors',
        'gfa_total', 'gfa_parking', 'gfa_building', 'largest_use_gfa', 'second_use_gfa', 'third_use_gfa',
        'energy_star', 'site_eui', 'site_eui_wn', 'source_eui', 'source_eui_wn', 'site_energy', 'site_energy_wn',
        'steam_kbtu', 'elec_kwh', 'elec_kbtu', 'gas_therms', 'gas_kbtu', 'total_ghg', 'ghg_intensity'])::DOUBLE
    FROM building_reports
) UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (report_id))))
