WITH cells AS (FROM $source_cells),
     ranges AS (
         SELECT column_name, count(*) - count(number) - count(text) AS n_null, 100 * n_null / count(*) AS null_pct,
                min(number) AS min_number, max(number) AS max_number, min(text) AS min_text, max(text) AS max_text
         FROM cells GROUP BY column_name
     ),
     frequent AS (
         SELECT column_name, number, text, count(*) AS n,
                row_number() OVER (PARTITION BY column_name ORDER BY n DESC, number, text) AS place
         FROM cells WHERE number IS NOT NULL OR text IS NOT NULL
         GROUP BY column_name, number, text QUALIFY place <= 3
     )
SELECT column_name, coalesce(place, 1)::INT AS top_rank, header_name, portal_type,
       coalesce(nullif(description, ''), 'N/A') AS description, n_null, null_pct, min_number, max_number,
       number AS top_number, min_text, max_text, text AS top_text, coalesce(n, 0) AS top_count
FROM ranges JOIN source_columns USING (column_name) LEFT JOIN frequent USING (column_name)
