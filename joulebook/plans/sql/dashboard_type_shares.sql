WITH placed AS (
    SELECT *, least(row_number() OVER ranking, 6)::INT AS place
    FROM (SELECT year_filter, type_filter, type, sum(total_ghg) AS total FROM $dashboard_choices GROUP BY ALL)
    WINDOW ranking AS (PARTITION BY year_filter, type_filter ORDER BY round(total, 6) DESC, type)
)
SELECT *, emissions / sum(emissions) OVER (PARTITION BY year_filter, type_filter) AS share
FROM (
    SELECT year_filter, type_filter, place, if(place = 6, 'Others', type) AS label, sum(total) AS emissions
    FROM placed GROUP BY ALL
)
