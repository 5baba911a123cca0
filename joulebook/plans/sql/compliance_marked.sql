-- The rows of "flagged" with the reason of the compliance step.
SELECT *, CASE WHEN is_marked THEN 'Pre-marked Outlier'
               WHEN is_refused THEN 'Non-Compliant Status'
               WHEN n_null >= 15 THEN 'Excessive Missing Data' END AS reason,
       MAP {'Pre-marked Outlier': is_marked,
            'Non-Compliant Status': is_refused,
            'Excessive Missing Data': reason = 'Excessive Missing Data'} AS matches
FROM (
    SELECT *, (len(cells) - list_count(cells))::INT AS n_null
    FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells FROM flagged)
)
