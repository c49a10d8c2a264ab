-- Records and adverts per capture week, region and macro-sector, once all have arrived.
WITH dated AS (
    SELECT *,
        try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) AS y,
        try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) AS m,
        try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) AS d,
        CASE WHEN y >= 1 THEN try(make_date(y, m, d)) END AS grab_date
    FROM drop_postings
)
SELECT date_trunc('week', grab_date)::DATE AS week_start, idregion, idmacro_sector,
    count(*) AS n_records, count(DISTINCT general_id) AS n_adverts
FROM dated
WHERE general_id IS NOT NULL AND grab_date IS NOT NULL
GROUP BY ALL
