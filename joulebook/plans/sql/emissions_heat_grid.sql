WITH located AS (FROM building_reports WHERE latitude != 0 AND longitude != 0 AND total_ghg > 0)
SELECT floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x, count(*) AS n_reports,
       sum(total_ghg) AS emissions, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
       (SELECT avg(latitude) FROM located) AS center_latitude,
       (SELECT avg(longitude) FROM located) AS center_longitude
FROM located GROUP BY 1, 2
