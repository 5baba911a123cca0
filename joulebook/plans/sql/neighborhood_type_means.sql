SELECT neighborhood, primary_property_type, count(*) AS n_reports, count(total_ghg) AS n_values,
       avg(total_ghg) AS mean_ghg
FROM building_reports WHERE neighborhood IS NOT NULL AND primary_property_type IS NOT NULL
GROUP BY ALL
