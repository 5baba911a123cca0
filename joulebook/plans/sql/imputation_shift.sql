WITH cells AS (
    SELECT variable, x, false AS filled FROM $numeric_cells WHERE variable != 'data_year'
    UNION ALL
    SELECT variable, x, true FROM $cascade_impute UNPIVOT (x FOR variable IN (COLUMNS(* EXCLUDE (report_id))))
), shares AS (
    SELECT *, count(x) FILTER (filled) OVER upto / nullif(count(x) FILTER (filled) OVER whole, 0)
              - count(x) FILTER (NOT filled) OVER upto / count(x) FILTER (NOT filled) OVER whole AS gap
    FROM cells WINDOW whole AS (PARTITION BY variable), upto AS (PARTITION BY variable ORDER BY x)
)
SELECT variable, count(x) FILTER (filled) - count(x) FILTER (NOT filled) AS n_filled,
       avg(x) FILTER (NOT filled) AS mean_before, avg(x) FILTER (filled) AS mean_after,
       max(abs(gap)) AS ks_distance
FROM shares GROUP BY variable
