SELECT *, (row_number() OVER (ORDER BY round(mean_ghg, 6) DESC, neighborhood))::INT AS place,
       mean_ghg >= quantile_cont(mean_ghg, 0.9) OVER () AS high_emitter
FROM (
    SELECT neighborhood, count(*) AS n_reports, avg(total_ghg) AS mean_ghg
    FROM $unified_neighborhoods WHERE total_ghg IS NOT NULL GROUP BY neighborhood
)
