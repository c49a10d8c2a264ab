-- Per delivery and typed field, the stated values that are no date or no number.
WITH fields AS (
    SELECT snapshot_id, row_id, field, concat(y, m, d) <> '' AS stated,
        CASE WHEN regexp_full_match(concat(y, '/', m, '/', d), '[0-9]{1,4}/[0-9]{1,4}/[0-9]{1,4}')
            THEN y::INT >= 1 AND try(make_date(y::INT, m::INT, d::INT)) IS NOT NULL
            ELSE false
        END AS readable
    FROM drop_postings, LATERAL (VALUES
        ('grab_date', year_grab_date, month_grab_date, day_grab_date),
        ('expire_date', year_expire_date, month_expire_date, day_expire_date)
    ) AS dates(field, y, m, d)
    UNION ALL
    SELECT snapshot_id, row_id, 'salaryvalue', salaryvalue <> '',
        regexp_full_match(salaryvalue, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    FROM drop_postings
)
SELECT snapshot_id, field, count(*) AS n_records, count(*) FILTER (stated) AS n_stated,
    count(*) FILTER (stated AND NOT readable) AS n_unreadable,
    min(row_id) FILTER (stated AND NOT readable) AS first_row_id
FROM fields
GROUP BY ALL
