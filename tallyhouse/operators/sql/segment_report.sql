SELECT * EXCLUDE (stage) FROM report_rows WHERE stage = 'old'
