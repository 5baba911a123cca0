WITH flagged AS (FROM $flagged_inliers)
SELECT report_id, is_mixed_use, has_score, total_ghg, n_floors, n_buildings,
       if(year_built BETWEEN 1816 AND 2016, 2016 - year_built, NULL)::DOUBLE AS age, energy_star,
       primary_property_type, building_type, neighborhood, latitude, longitude,
       if(regexp_full_match(upper(neighborhood), '[\t-\r\x{85}\p{Z}]*DOWNTOWN[\t-\r\x{85}\p{Z}]*'), 1, 0)
           AS is_downtown,
       sqrt((latitude - 47.6038) ** 2 + (longitude + 122.3301) ** 2) AS distance_to_center,
       ln(if(gfa_total < 1, 1, gfa_total)) AS log_gfa,
       gfa_total / (if(n_buildings < 1, 1, n_buildings) + 1e-9) AS surface_per_building,
       gfa_total / (if(n_floors < 1, 1, n_floors) + 1e-9) AS surface_per_floor,
       if(gfa_parking > 0, 1, 0) AS has_parking,
       coalesce(gfa_parking, 0) / (if(gfa_total < 1, 1, gfa_total) + 1e-9) AS parking_share,
       (energy_star IS NOT NULL)::INT AS has_energy_star, if(gas_kbtu > 0, 1, 0) AS has_gas,
       if(steam_kbtu > 0, 1, 0) AS has_steam, age * energy_star AS age_energy_star
FROM $compliance_marked WHERE reason IS NULL
