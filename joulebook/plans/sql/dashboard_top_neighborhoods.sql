SELECT year_filter, type_filter, (row_number() OVER ranking)::INT AS place, neighborhood, emissions
FROM (SELECT year_filter, type_filter, neighborhood, sum(total_ghg) AS emissions FROM $dashboard_choices GROUP BY ALL)
WINDOW ranking AS (PARTITION BY year_filter, type_filter ORDER BY round(emissions, 6) DESC, neighborhood)
QUALIFY place <= 15
