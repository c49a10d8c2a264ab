-- The skill facts of two regions' second half of 2025, with their posting's region and date.
SELECT snapshot_id, general_id, idescoskill_level_3, p.region_code, grab_date
FROM fact_skills
JOIN fact_postings p USING (snapshot_id, general_id)
JOIN dim_snapshot USING (snapshot_id)
WHERE p.region_code IN ('ITC4', 'ITC7') AND year = 2025 AND month BETWEEN 7 AND 12
