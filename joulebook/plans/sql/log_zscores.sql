-- One z-score per row of "incoming" and energy variable.
SELECT report_id, variable, x,
       CASE WHEN primary_property_type IS NULL THEN NULL
            WHEN count(v) OVER peers <= 5 THEN 0
            WHEN min(v) OVER peers < max(v) OVER peers THEN (v - avg(v) OVER peers) / stddev_pop(v) OVER peers
       END AS z
FROM (
    SELECT report_id, primary_property_type, variable, x, if(x IS NULL, NULL, ln(1 + greatest(x, 0))) AS v
    FROM incoming UNPIVOT INCLUDE NULLS (x FOR variable IN (
        site_energy, site_energy_wn, total_ghg, site_eui_wn, source_eui, source_eui_wn, elec_kwh, elec_kbtu))
)
WINDOW peers AS (PARTITION BY primary_property_type, variable)
