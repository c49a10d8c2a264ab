-- The stored skills, and the new ones with the least non-empty values of their least snapshot.
WITH defining AS (
    SELECT * EXCLUDE (general_id, year_grab_date, month_grab_date)
    FROM drop_skills ANTI JOIN dim_esco_skill USING (idescoskill_level_3)
    WHERE idescoskill_level_3 <> ''
    QUALIFY snapshot_id = min(snapshot_id) OVER (PARTITION BY idescoskill_level_3)
)
SELECT *, NULL::VARCHAR AS added_by FROM dim_esco_skill
UNION ALL BY NAME
SELECT idescoskill_level_3, snapshot_id AS added_by,
    min(nullif(COLUMNS('^(esco|onet|pillar).*'), '')) AS '\0'
FROM defining
GROUP BY idescoskill_level_3, snapshot_id
