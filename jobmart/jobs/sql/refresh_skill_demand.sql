-- Monthly skill demand, built anew after all good deliveries have been loaded with overwrite.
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
), kept AS (
    FROM drop_postings SEMI JOIN good USING (snapshot_id)
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY
            try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            row_id
    ) = 1
), postings AS (
    SELECT snapshot_id, general_id, idesco_level_5,
        split_part(snapshot_id, '_', 2)::INT AS year, split_part(snapshot_id, '_', 3)::INT AS month
    FROM kept
    UNION ALL
    SELECT snapshot_id, general_id, idesco_level_5, year, month
    FROM fact_postings JOIN dim_snapshot USING (snapshot_id) ANTI JOIN good USING (snapshot_id)
), skills AS (
    FROM pairs SEMI JOIN good USING (snapshot_id)
    UNION ALL
    FROM fact_skills ANTI JOIN good USING (snapshot_id)
)
SELECT year, month, idesco_level_5, idescoskill_level_3,
    count(DISTINCT (snapshot_id, general_id)) AS n_postings
FROM postings JOIN skills USING (snapshot_id, general_id)
GROUP BY ALL
