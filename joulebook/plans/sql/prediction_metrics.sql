SELECT count(*) AS total_predictions, avg(predicted_co2) AS average_co2 FROM prediction_log
