-- One quartile flag per row of "incoming" and size or intensity variable.
SELECT report_id, variable, x,
       if(primary_property_type IS NOT NULL AND n > 5
          AND (x < q1 - 4 * (q3 - q1) OR x > q3 + 4 * (q3 - q1)), 1, 0) AS flag
FROM (
    SELECT report_id, primary_property_type, variable, x, count(x) OVER peers AS n,
           quantile_cont(x, 0.25) OVER peers AS q1, quantile_cont(x, 0.75) OVER peers AS q3
    FROM incoming UNPIVOT INCLUDE NULLS (x FOR variable IN (
        n_floors, ghg_intensity, site_eui, gas_therms, gas_kbtu, steam_kbtu, gfa_total,
        largest_use_gfa, second_use_gfa, energy_star))
    WINDOW peers AS (PARTITION BY primary_property_type, variable)
)
