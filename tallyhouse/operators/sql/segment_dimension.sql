SELECT organization_id, segment_id, segment_label FROM units
