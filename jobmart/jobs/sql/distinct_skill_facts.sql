-- The distinct pairs of posting and skill in the raw records.
SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
FROM drop_skills
WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
