SELECT year_filter, type_filter, floor(latitude * 200)::BIGINT AS cell_y,
       floor(longitude * 200)::BIGINT AS cell_x, count(*) AS n_reports, sum(total_ghg) AS emissions
FROM $dashboard_choices GROUP BY ALL
