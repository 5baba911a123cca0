WITH counts AS (
    SELECT variable, if(variable = 'neighborhood', upper(text[1]) || lower(text[2:]), text) AS label, count(*) AS n
    FROM $text_cells
    WHERE text IS NOT NULL
      AND variable IN ('building_type', 'primary_property_type', 'neighborhood', 'use_types', 'largest_use_type')
    GROUP BY ALL
), shares AS (
    SELECT variable, label, row_number() OVER (PARTITION BY variable ORDER BY n DESC, label) AS place, n,
           100 * n / sum(n) OVER (PARTITION BY variable) AS pct, pct < 1 AS is_rare
    FROM counts
)
SELECT *, count(*) OVER labels AS n_labels, count(*) FILTER (is_rare) OVER labels AS n_rare
FROM shares WINDOW labels AS (PARTITION BY variable)
QUALIFY place <= 12 OR place > n_labels - 20
