WITH studied AS (
    SELECT unnest(['age_score', 'age_area']) AS study, unnest([energy_star, gfa_total]) AS other,
           2016 - year_built AS age, total_ghg
    FROM building_reports WHERE total_ghg >= 0 AND year_built BETWEEN 1 AND 2016
), terms AS (
    SELECT study, unnest(['age', 'other', 'product']) AS term, unnest([age, other, age * other]) AS x, total_ghg
    FROM studied WHERE other > 0
), pairs AS (
    SELECT [study, term, 'raw'] AS variable, x, total_ghg AS y FROM terms
    UNION ALL
    SELECT [study, term, 'log'], ln(x + if(study = 'age_area' AND term = 'other', 0, 1)), ln(1 + total_ghg) FROM terms
)
SELECT variable[1] AS study, variable[2] AS term, variable[3] AS form, n, if(n >= 3, pearson, NULL) AS pearson,
       max(spearman) FILTER (n >= 3 AND form = 'raw') OVER (PARTITION BY study, term) AS spearman
FROM $pair_correlations
