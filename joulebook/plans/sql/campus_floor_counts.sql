SELECT n_floors, count(*) AS n_reports FROM $clean_reports WHERE is_campus = 1 AND n_floors > 0 GROUP BY n_floors
