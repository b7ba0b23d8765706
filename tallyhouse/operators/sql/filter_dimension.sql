SELECT organization_id, filter_id, filter_label FROM tags
