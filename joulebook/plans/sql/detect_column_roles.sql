SELECT column_name, data_type, count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
       CASE WHEN data_type = 'string' THEN 'categorical' WHEN n_distinct <= 2 THEN 'binary' ELSE 'numeric' END
           AS model_role
FROM $source_cells GROUP BY column_name, data_type
