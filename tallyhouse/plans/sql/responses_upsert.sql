SELECT * FROM updated_responses
