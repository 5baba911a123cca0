SELECT if(COLUMNS(*)::VARCHAR IN ('', 'NA', 'N/A', 'null', 'NaN'), NULL, COLUMNS(*)) FROM $clean_reports
