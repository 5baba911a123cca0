-- Both correlations of x and y for each variable of "pairs".
SELECT variable, count(*) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr(rank_x, rank_y)) AS spearman
FROM (
    SELECT *,
           rank() OVER (PARTITION BY variable ORDER BY x) + count(*) OVER (PARTITION BY variable, x) / 2 AS rank_x,
           rank() OVER (PARTITION BY variable ORDER BY y) + count(*) OVER (PARTITION BY variable, y) / 2 AS rank_y
    FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL
)
GROUP BY variable
