-- The stream ends with the figures of the whole log.
FROM $prediction_metrics
