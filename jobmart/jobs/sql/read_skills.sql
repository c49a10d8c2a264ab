-- The skill facts of the default snapshots.
SELECT * FROM fact_skills WHERE snapshot_id IN ('ITC4_2026_1', 'ITC4_2026_2', 'ITK1_2026_2')
