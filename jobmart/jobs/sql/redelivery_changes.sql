-- Per stored snapshot and fact column, the postings whose second delivery has another value.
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
), delivered AS (
    SELECT snapshot_id, general_id,
        nullif(regexp_extract(snapshot_id, '^([A-Z0-9]+)_[0-9]{4}_[0-9]{1,2}$', 1), '')
            AS region_code,
        CASE WHEN y >= 1 THEN try(make_date(y, m, d)) END AS grab_date,
        CASE WHEN ey >= 1 THEN try(make_date(ey, em, ed)) END AS expire_date,
        idcity, idcontract, ideducational_level, idsector, idexperience, idworking_hours, idsalary,
        CASE WHEN regexp_full_match(salaryvalue,
            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(salaryvalue AS DOUBLE)
        END AS salaryvalue,
        idesco_level_5, cp2021_id_level_5, source, companyname
    FROM kept LEFT JOIN companies USING (snapshot_id, general_id)
)
SELECT snapshot_id, column_name, count(*) AS n_postings, count(*) FILTER (changed) AS n_changed
FROM fact_postings o JOIN delivered n USING (snapshot_id, general_id), LATERAL (VALUES
    ('region_code', o.region_code IS DISTINCT FROM n.region_code),
    ('grab_date', o.grab_date IS DISTINCT FROM n.grab_date),
    ('expire_date', o.expire_date IS DISTINCT FROM n.expire_date),
    ('idcity', o.idcity IS DISTINCT FROM n.idcity),
    ('idcontract', o.idcontract IS DISTINCT FROM n.idcontract),
    ('ideducational_level', o.ideducational_level IS DISTINCT FROM n.ideducational_level),
    ('idsector', o.idsector IS DISTINCT FROM n.idsector),
    ('idexperience', o.idexperience IS DISTINCT FROM n.idexperience),
    ('idworking_hours', o.idworking_hours IS DISTINCT FROM n.idworking_hours),
    ('idsalary', o.idsalary IS DISTINCT FROM n.idsalary),
    ('salaryvalue', o.salaryvalue IS DISTINCT FROM n.salaryvalue),
    ('idesco_level_5', o.idesco_level_5 IS DISTINCT FROM n.idesco_level_5),
    ('cp2021_id_level_5', o.cp2021_id_level_5 IS DISTINCT FROM n.cp2021_id_level_5),
    ('source', o.source IS DISTINCT FROM n.source),
    ('companyname', o.companyname IS DISTINCT FROM n.companyname)
) AS compared(column_name, changed)
WHERE snapshot_id IN (SELECT snapshot_id FROM dim_snapshot)
GROUP BY ALL
