SELECT check_name, count(a - b) AS n_compared, count(*) FILTER (abs(a - b) > 0.01 * abs(a)) AS n_mismatch,
       min(a / nullif(b, 0)) AS min_ratio, avg(a / nullif(b, 0)) AS mean_ratio, max(a / nullif(b, 0)) AS max_ratio
FROM (
    SELECT unnest(['electricity', 'gas', 'area', 'uses']) AS check_name,
           unnest([elec_kbtu, gas_kbtu, gfa_total, gfa_building]) AS a,
           unnest([3.412 * elec_kwh, 100 * gas_therms, gfa_parking + gfa_building,
                   list_sum([largest_use_gfa, second_use_gfa, third_use_gfa])]) AS b
    FROM building_reports
)
GROUP BY check_name
