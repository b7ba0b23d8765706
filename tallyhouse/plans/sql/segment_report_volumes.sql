SELECT organization_id, (row_no - 1) // 10000 + 1 AS volume, (row_no - 1) % 10000 + 1 AS row_no,
       * EXCLUDE (organization_id, row_no)
FROM ({segment_report_delivery})
