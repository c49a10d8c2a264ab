-- What a sync would do with each offered archive.
WITH archives AS (
    SELECT file_name, size_bytes,
        regexp_extract(file_name, '^[A-Z0-9]+_[0-9]+_[0-9]+') AS snapshot_id,
        regexp_extract(file_name, '[0-9]_([a-z_]+)\.zip$', 1) AS kind
    FROM drop_files
    WHERE folder = 'remote' AND regexp_full_match(
        file_name, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}_(postings|postings_raw|skills)\.zip'
    )
)
SELECT a.file_name, snapshot_id, a.size_bytes AS remote_bytes, l.size_bytes AS landing_bytes,
    CASE
        WHEN count(*) OVER (PARTITION BY snapshot_id) < 3 THEN 'incomplete'
        WHEN snapshot_id IN (SELECT snapshot_id FROM dim_snapshot) THEN 'stored'
        WHEN l.file_name IS NULL THEN 'copy_new'
        WHEN l.size_bytes <> a.size_bytes THEN 'copy_resized'
        ELSE 'keep'
    END AS action
FROM archives a LEFT JOIN drop_files l ON l.file_name = a.file_name AND l.folder = 'landing'
