-- The open and the new adverts of each region and day.
WITH spans AS (
    SELECT region_code, general_id, grab_date, expire_date,
        min(grab_date) OVER (PARTITION BY region_code, general_id) AS first_seen
    FROM fact_postings
    WHERE expire_date >= grab_date
), days AS (
    SELECT region_code,
        unnest(generate_series(min(grab_date), max(grab_date), INTERVAL 1 DAY))::DATE AS day
    FROM spans
    GROUP BY region_code
)
SELECT d.region_code, day, count(DISTINCT general_id) AS n_open,
    count(DISTINCT general_id) FILTER (first_seen = day) AS n_new
FROM days d
LEFT JOIN spans s ON s.region_code = d.region_code AND day BETWEEN grab_date AND expire_date
GROUP BY ALL
