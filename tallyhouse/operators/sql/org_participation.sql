SELECT * EXCLUDE (stage) FROM survey_sums WHERE stage = 'old'
