"""Join and grouping keys for each result grain.

Every key includes the organization (tenant). Cross-tenant references therefore never match, and a
single plan can process any number of tenants while keeping their data isolated.
"""

ORG = "organization_id"
SURVEY_KEY = [ORG, "survey_id"]
SEGMENT_KEY = [ORG, "segment_id"]
FILTER_KEY = [ORG, "filter_id"]
CELL_KEY = [ORG, "survey_id", "filter_id", "segment_id"]
LABEL_PAIR_KEY = [ORG, "segment_label", "filter_label"]
# Groups cells by segment and tag across all surveys.
ID_PAIR_KEY = [ORG, "segment_id", "filter_id"]
