-- How each landed file compares with the supplier's file of the same name.
SELECT l.file_name, octet_length(l.content) AS landing_bytes,
    octet_length(r.content) AS remote_bytes,
    CASE
        WHEN r.content IS NULL THEN 'withdrawn'
        WHEN r.content = l.content THEN 'identical'
        WHEN landing_bytes = remote_bytes THEN 'damaged'
        ELSE 'resized'
    END AS verdict
FROM drop_files l LEFT JOIN drop_files r ON r.file_name = l.file_name AND r.folder = 'remote'
WHERE l.folder = 'landing'
