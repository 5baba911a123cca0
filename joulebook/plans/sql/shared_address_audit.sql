SELECT address, data_year, count(*) AS n_reports, count(DISTINCT building_id) AS n_building_ids,
       count(DISTINCT gfa_total) AS n_areas, count(DISTINCT primary_property_type) AS n_types,
       stddev_samp(total_ghg) AS ghg_std, n_areas = 1 AND n_types = 1 AS suspect
FROM building_reports WHERE address IS NOT NULL
GROUP BY address, data_year HAVING count(*) > 1
