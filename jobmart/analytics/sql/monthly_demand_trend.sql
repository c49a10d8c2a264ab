-- Postings per region, occupation and month, against one and twelve months before.
WITH counts AS (
    SELECT s.region_code, idesco_level_4, year, month, year * 12 + month AS month_no,
        count(*) AS n_postings
    FROM fact_postings LEFT JOIN dim_esco_occupation USING (idesco_level_5)
    JOIN dim_snapshot s USING (snapshot_id)
    GROUP BY ALL
), compared AS (
    SELECT * EXCLUDE (month_no),
        CASE WHEN EXISTS (
            FROM dim_snapshot s
            WHERE s.region_code = c.region_code AND s.year * 12 + s.month = c.month_no - 1
        ) THEN coalesce((
            SELECT sum(e.n_postings)::BIGINT FROM counts e
            WHERE e.region_code = c.region_code AND e.month_no = c.month_no - 1
                AND e.idesco_level_4 IS NOT DISTINCT FROM c.idesco_level_4
        ), 0) END AS n_month_before,
        CASE WHEN EXISTS (
            FROM dim_snapshot s
            WHERE s.region_code = c.region_code AND s.year * 12 + s.month = c.month_no - 12
        ) THEN coalesce((
            SELECT sum(e.n_postings)::BIGINT FROM counts e
            WHERE e.region_code = c.region_code AND e.month_no = c.month_no - 12
                AND e.idesco_level_4 IS NOT DISTINCT FROM c.idesco_level_4
        ), 0) END AS n_year_before
    FROM counts c
)
SELECT *, (n_postings - n_month_before) / nullif(n_month_before, 0) AS month_change,
    (n_postings - n_year_before) / nullif(n_year_before, 0) AS year_change
FROM compared
