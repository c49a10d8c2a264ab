-- The typed fact row of each posting in a delivery with a valid id.
WITH numbered AS (
    SELECT *,
        try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) AS y,
        try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) AS m,
        try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) AS d,
        try_cast(regexp_extract(year_expire_date, '^[0-9]{1,4}$') AS INT) AS ey,
        try_cast(regexp_extract(month_expire_date, '^[0-9]{1,4}$') AS INT) AS em,
        try_cast(regexp_extract(day_expire_date, '^[0-9]{1,4}$') AS INT) AS ed
    FROM drop_postings
    WHERE general_id IS NOT NULL
        AND regexp_full_match(snapshot_id, '[A-Z0-9]+_[0-9]{4}_[0-9]{1,2}')
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, general_id) AS n_records
    FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) = 1
), companies AS (
    SELECT snapshot_id, general_id, first(companyname ORDER BY row_id) AS companyname,
        count(*) AS n_records
    FROM drop_companies
    GROUP BY ALL
)
SELECT snapshot_id, general_id, split_part(snapshot_id, '_', 1) AS region_code,
    CASE WHEN y >= 1 THEN try(make_date(y, m, d)) END AS grab_date,
    CASE WHEN ey >= 1 THEN try(make_date(ey, em, ed)) END AS expire_date,
    idcity, idcontract, ideducational_level, idsector, idexperience, idworking_hours, idsalary,
    CASE WHEN regexp_full_match(salaryvalue,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(salaryvalue AS DOUBLE)
    END AS salaryvalue,
    idesco_level_5, cp2021_id_level_5, source, companyname
FROM kept LEFT JOIN companies USING (snapshot_id, general_id)
