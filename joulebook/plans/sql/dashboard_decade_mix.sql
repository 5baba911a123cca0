SELECT year_filter, type_filter, (floor(year / 10) * 10)::INT AS decade, sum(elec_kbtu) AS elec_kbtu,
       sum(gas_kbtu) AS gas_kbtu
FROM $dashboard_choices GROUP BY ALL
