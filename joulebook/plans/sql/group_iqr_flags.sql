WITH incoming AS (FROM building_reports)
FROM (
    PIVOT (SELECT report_id, 'iqr_' || variable AS name, flag FROM $fence_flags)
    ON name IN ('iqr_n_floors', 'iqr_ghg_intensity', 'iqr_site_eui', 'iqr_gas_therms', 'iqr_gas_kbtu',
                'iqr_steam_kbtu', 'iqr_gfa_total', 'iqr_largest_use_gfa', 'iqr_second_use_gfa', 'iqr_energy_star')
    USING max(flag)
)
