WITH tests AS (
    SELECT report_id, unnest([
        {'turn': 1, 'anomaly': 'negative_energy', 'removes': true,
         'met': least(site_energy, total_ghg, elec_kbtu, gas_kbtu) < 0},
        (2, 'invalid_area', true, gfa_total <= 0),
        (3, 'zero_floors_campus', false, n_floors <= 0 AND building_type = 'Campus'),
        (4, 'zero_floors_single', false, n_floors <= 0 AND building_type IS DISTINCT FROM 'Campus'),
        (5, 'bad_status', true, compliance_status IS DISTINCT FROM 'Compliant'),
        (6, 'ratio_critical', true, ratio > 1.3),
        (7, 'ratio_multi', false, ratio > 1.05 AND n_buildings > 1),
        (8, 'ratio_single', true, ratio > 1.05 AND coalesce(n_buildings, 0) <= 1),
        (9, 'ratio_tolerated', false, ratio > 1 AND ratio <= 1.05),
        (10, 'energy_mismatch', true,
         abs(list_sum([elec_kbtu, gas_kbtu, steam_kbtu]) - site_energy) / nullif(site_energy, 0) > 0.1),
        (11, 'invalid_year', true, year_built < 1900 OR year_built > 2015)
    ], recursive := true)
    FROM (SELECT *, largest_use_gfa / nullif(gfa_total, 0) AS ratio FROM building_reports)
), ended AS (
    SELECT *, min(turn) FILTER (removes AND met) OVER (PARTITION BY report_id) AS removed_at FROM tests
), cases AS (
    SELECT anomaly, removes, met AND turn <= coalesce(removed_at, turn) AS counts FROM ended
    UNION ALL SELECT 'total_removed', true, removed_at IS NOT NULL FROM ended WHERE turn = 1
    UNION ALL SELECT 'total_kept', false, removed_at IS NULL FROM ended WHERE turn = 1
)
SELECT anomaly, removes, count(*) FILTER (counts) AS n_cases, 100 * n_cases / count(*) AS pct
FROM cases GROUP BY anomaly, removes
