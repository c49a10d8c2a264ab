-- The snapshot archives in the supplier's folder.
WITH archives AS (
    SELECT file_name, size_bytes,
        regexp_extract(file_name, '^[A-Z0-9]+_[0-9]+_[0-9]+') AS snapshot_id,
        regexp_extract(file_name, '[0-9]_([a-z_]+)\.zip$', 1) AS kind
    FROM drop_files
    WHERE folder = 'remote' AND regexp_full_match(
        file_name, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}_(postings|postings_raw|skills)\.zip'
    )
)
SELECT * FROM archives
