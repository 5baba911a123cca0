SELECT variable, word, count(*) AS n, n / max(n) OVER (PARTITION BY variable) AS weight
FROM (
    SELECT variable, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS word
    FROM $text_cells WHERE variable IN ('primary_property_type', 'use_types')
)
GROUP BY variable, word
