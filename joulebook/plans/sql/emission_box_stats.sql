WITH points AS (
    SELECT unnest(['building_type', 'era_score', 'steam']) AS chart,
           unnest([building_type, era || if(energy_star IS NULL, '/unscored', '/scored'),
                   if(steam_kbtu > 0, 'steam', 'none')]) AS label,
           unnest([total_ghg, ghg_intensity, ghg_intensity]) AS x
    FROM $dated_reports
)
FROM $box_figures
