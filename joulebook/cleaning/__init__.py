"""Rule-based cleaning of submitted reports, with audits of the results."""
