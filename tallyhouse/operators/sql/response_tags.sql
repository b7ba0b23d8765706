SELECT organization_id, response_id, filter_id, filter_label FROM links
