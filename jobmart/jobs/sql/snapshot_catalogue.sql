-- The stored snapshots with their sizes, numbered in calendar order.
SELECT s.*,
    (SELECT count(*) FROM fact_postings f WHERE f.snapshot_id = s.snapshot_id) AS n_postings,
    (SELECT count(*) FROM fact_skills f WHERE f.snapshot_id = s.snapshot_id) AS n_skills,
    (row_number() OVER (ORDER BY year, month, region_code, snapshot_id))::INT AS position
FROM dim_snapshot s
