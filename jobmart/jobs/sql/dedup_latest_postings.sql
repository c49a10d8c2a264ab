-- The most recently captured record of each posting.
WITH numbered AS (
    SELECT *,
        try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) AS y,
        try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) AS m,
        try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) AS d
    FROM drop_postings
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, general_id) AS n_records
    FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) = 1
)
SELECT snapshot_id, general_id, row_id,
    CASE WHEN y >= 1 THEN try(make_date(y, m, d)) END AS grab_date, n_records
FROM kept
