-- Delivered labels that differ from the stored label of their key.
WITH labels(dim_table, dim_key, delivered_label, stored_label, snapshot_id) AS (
    SELECT 'dim_geography', idcity, r.city, d.city,
        snapshot_id
    FROM drop_postings r JOIN dim_geography d USING (idcity)
    UNION ALL
    SELECT 'dim_sector', idsector, r.sector, d.sector,
        snapshot_id
    FROM drop_postings r JOIN dim_sector d USING (idsector)
    UNION ALL
    SELECT 'dim_esco_occupation', idesco_level_5, r.esco_level_5, d.esco_level_5,
        snapshot_id
    FROM drop_postings r JOIN dim_esco_occupation d USING (idesco_level_5)
    UNION ALL
    SELECT 'dim_esco_skill', idescoskill_level_3, r.escoskill_level_3, d.escoskill_level_3,
        snapshot_id
    FROM drop_skills r JOIN dim_esco_skill d USING (idescoskill_level_3)
)
SELECT dim_table, dim_key, delivered_label, stored_label,
    count(*) AS n_records, count(DISTINCT snapshot_id) AS n_snapshots
FROM labels
WHERE delivered_label <> '' AND delivered_label IS DISTINCT FROM stored_label
GROUP BY ALL
