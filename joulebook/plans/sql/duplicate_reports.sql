SELECT report_id, building_id, min(report_id) OVER copies AS original_id, count(*) OVER copies AS group_size,
       if(min(report_id) OVER (PARTITION BY content, building_id) < report_id, 'exact', 'other_id') AS kind
FROM (
    SELECT report_id, building_id, struct_pack(*COLUMNS(* EXCLUDE (report_id, building_id))) AS content
    FROM building_reports
)
WINDOW copies AS (PARTITION BY content)
QUALIFY report_id > original_id
