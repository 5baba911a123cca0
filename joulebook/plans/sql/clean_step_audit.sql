SELECT step, tested.key AS reason, count(*) AS rows_before, count(*) - count(outcome) AS rows_after,
       count(*) FILTER (tested.value) AS n_matched, count(*) FILTER (outcome = tested.key) AS n_removed
FROM (SELECT step, reason AS outcome, unnest(map_entries(matches)) AS tested FROM $step_outcomes)
GROUP BY step, tested.key
