-- Each job board's monthly postings, and where they halve or double.
WITH counts AS (
    SELECT source, year, month, count(*) AS n
    FROM fact_postings JOIN dim_snapshot USING (snapshot_id)
    WHERE source <> ''
    GROUP BY ALL
), grid AS (
    SELECT source, unnest(
        (SELECT list(DISTINCT {'year': year, 'month': month}) FROM dim_snapshot), recursive := true
    )
    FROM (SELECT DISTINCT source FROM counts)
)
SELECT source, year, month, coalesce(n, 0) AS n_postings,
    lag(n_postings) OVER (PARTITION BY source ORDER BY year, month) AS n_before,
    CASE
        WHEN n_before >= 10 AND n_before > 2 * n_postings THEN 'drop'
        WHEN n_postings >= 10 AND n_postings > 2 * n_before THEN 'jump'
        ELSE 'none'
    END AS signal
FROM grid LEFT JOIN counts USING (source, year, month)
