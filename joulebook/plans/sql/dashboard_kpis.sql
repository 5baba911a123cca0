SELECT year_filter, type_filter, count(*) AS n_reports, sum(total_ghg) AS total_emissions,
       avg(total_ghg) AS mean_emissions, sum(site_energy) AS total_energy, avg(energy_star) AS mean_score
FROM $dashboard_choices GROUP BY ALL
