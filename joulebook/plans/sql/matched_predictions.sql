-- The predictions that can be evaluated, with the reported log emissions y and the residual r.
SELECT run_id, report_id, property_name, primary_property_type, total_ghg, predicted_log,
       ln(1 + total_ghg) AS y, y - predicted_log AS r
FROM backtest_predictions JOIN building_reports USING (report_id)
WHERE predicted_log IS NOT NULL AND total_ghg >= 0
