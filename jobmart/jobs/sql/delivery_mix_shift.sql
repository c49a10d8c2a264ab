-- The total variation distance between each delivery's codes and its region's last stored month.
WITH kept AS (
    FROM drop_postings
    WHERE general_id IS NOT NULL AND regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}')
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY
            try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) DESC NULLS FIRST,
            row_id
    ) = 1
), baselines AS (
    SELECT delivery, (
        SELECT first(snapshot_id ORDER BY year DESC, month DESC, snapshot_id)
        FROM dim_snapshot
        WHERE region_code = parts[1] AND (year, month) < (parts[2]::INT, parts[3]::INT)
    ) AS baseline_id
    FROM (SELECT DISTINCT snapshot_id AS delivery, split(snapshot_id, '_') AS parts FROM kept)
), sides AS (
    SELECT delivery, baseline_id, is_new,
        idcity AS dim_geography, idcontract AS dim_contract, ideducational_level AS dim_education,
        idsector AS dim_sector, idexperience AS dim_experience, idsalary AS dim_salary,
        idworking_hours AS dim_working_hours, idesco_level_5 AS dim_esco_occupation,
        cp2021_id_level_5 AS dim_cp2021, source AS dim_source
    FROM (
        SELECT *, true AS is_new FROM baselines JOIN kept ON snapshot_id = delivery
        UNION ALL BY NAME
        SELECT *, false AS is_new FROM baselines JOIN fact_postings ON snapshot_id = baseline_id
    )
), counts AS (
    SELECT delivery, baseline_id, dim_table,
        count(*) FILTER (is_new) AS n_new, count(*) FILTER (NOT is_new) AS n_old
    FROM sides UNPIVOT INCLUDE NULLS (code FOR dim_table IN (COLUMNS('dim_.*')))
    GROUP BY delivery, baseline_id, dim_table, code
), shares AS (
    SELECT *, (sum(n_new) OVER mix)::BIGINT AS n_delivered, (sum(n_old) OVER mix)::BIGINT AS n_baseline
    FROM counts
    WINDOW mix AS (PARTITION BY delivery, dim_table)
)
SELECT delivery AS snapshot_id, dim_table, baseline_id, n_delivered, n_baseline,
    sum(abs(n_new / n_delivered - n_old / nullif(n_baseline, 0))) / 2 AS distance
FROM shares
GROUP BY ALL
