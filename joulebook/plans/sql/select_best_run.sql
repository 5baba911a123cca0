SELECT experiment, run_id,
       coalesce(regexp_replace(lower(replace(run_name, 'GridSearch_', '')), '[ /]', '_', 'g'), 'unknown_model')
           AS model_name,
       r2, mae, rmse, count(*) OVER study AS n_runs
FROM model_runs
WINDOW study AS (PARTITION BY experiment)
QUALIFY count(r2) OVER study > 0 AND count(mae) OVER study > 0 AND count(rmse) OVER study > 0
    AND row_number() OVER (
        PARTITION BY experiment
        ORDER BY round_even(r2, 2) DESC NULLS LAST, round_even(mae, 3) NULLS LAST, round_even(rmse, 3) NULLS LAST,
                 started_at DESC, run_id) = 1
