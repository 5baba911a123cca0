-- The rows of "incoming" with repaired values and the reason of the physical step.
SELECT * REPLACE (site_energy_wn / nullif(gfa_building, 0) AS site_eui_wn),
       [entry.key FOR entry IN map_entries(matches) IF entry.value][1] AS reason
FROM (
    SELECT * REPLACE (
               if((site_energy > 0 AND (site_energy_wn IS NULL OR site_energy_wn = 0))
                  OR (site_energy > 100 AND site_energy_wn < site_energy * 0.1),
                  site_energy, site_energy_wn) AS site_energy_wn,
               if((source_eui > 0 AND (source_eui_wn IS NULL OR source_eui_wn = 0))
                  OR (source_eui > 100 AND source_eui_wn < source_eui * 0.1),
                  source_eui, source_eui_wn) AS source_eui_wn,
               if(n_floors <= 0, NULL, n_floors) AS n_floors),
           if(n_floors <= 0, 1, 0) AS is_zero_floor,
           if(building_type = 'Campus', 1, 0) AS is_campus,
           MAP {'Invalid GFA (<= 0)': gfa_total <= 0,
                'Negative Energy/GHG values': least(site_energy, total_ghg, elec_kbtu, gas_kbtu) < 0,
                'Incoherent GFA Ratio': largest_use_gfa / nullif(gfa_total, 0) > 1.4,
                'Energy Sum Mismatch':
                    abs(list_sum([elec_kbtu, gas_kbtu, steam_kbtu]) - site_energy) / nullif(site_energy, 0) > 0.25
           } AS matches
    FROM incoming
)
