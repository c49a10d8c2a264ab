-- The exported postings of the good deliveries, labelled by the first use of each code.
WITH pairs AS (
    SELECT DISTINCT snapshot_id, general_id, idescoskill_level_3
    FROM drop_skills
    WHERE general_id IS NOT NULL AND idescoskill_level_3 <> ''
), good AS (
    SELECT snapshot_id
    FROM drop_postings
    WHERE regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}')
    EXCEPT SELECT snapshot_id FROM drop_postings WHERE general_id IS NULL
    EXCEPT SELECT snapshot_id FROM pairs ANTI JOIN drop_postings USING (snapshot_id, general_id)
), numbered AS (
    SELECT *,
        try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) AS y,
        try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) AS m,
        try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) AS d
    FROM drop_postings
    WHERE snapshot_id IN (FROM good)
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, general_id) AS n_records
    FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) = 1
), ordered AS (
    SELECT *, row_number() OVER (
        ORDER BY snapshot_id, y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) AS turn
    FROM kept
)
SELECT snapshot_id, general_id::BIGINT AS general_id, idcity,
    CASE WHEN idcity <> '' THEN first(city) OVER (PARTITION BY idcity ORDER BY turn) END AS city,
    idesco_level_5,
    CASE WHEN idesco_level_5 <> ''
        THEN first(esco_level_5) OVER (PARTITION BY idesco_level_5 ORDER BY turn)
    END AS esco_level_5,
    (SELECT count(*) FROM pairs p
        WHERE p.snapshot_id = o.snapshot_id AND p.general_id = o.general_id)
        AS n_skills
FROM ordered o
