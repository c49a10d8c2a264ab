-- The postings of the default snapshots and regions.
SELECT * FROM fact_postings
WHERE snapshot_id IN ('ITC4_2026_1', 'ITC4_2026_2', 'ITK1_2026_2', 'ITC7_2026_2', 'ITC4_2099_1')
    AND region_code IN ('ITC4', 'ITK1')
