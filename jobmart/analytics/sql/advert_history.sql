-- Each advert's snapshots, spells and changes of pay.
WITH sightings AS (
    SELECT p.*, year * 12 + month AS month_no,
        month_no - dense_rank() OVER (PARTITION BY general_id ORDER BY month_no) AS spell
    FROM fact_postings p JOIN dim_snapshot USING (snapshot_id)
), changes AS (
    SELECT general_id
    FROM sightings
    WHERE isfinite(salaryvalue)
    QUALIFY salaryvalue
        <> lag(salaryvalue) OVER (PARTITION BY general_id ORDER BY month_no, snapshot_id)
)
SELECT general_id,
    first(snapshot_id ORDER BY month_no, snapshot_id) AS first_snapshot,
    last(snapshot_id ORDER BY month_no, snapshot_id) AS last_snapshot,
    count(*) AS n_snapshots, count(DISTINCT region_code) AS n_regions,
    count(DISTINCT spell) AS n_spells,
    (SELECT count(*) FROM changes c WHERE c.general_id = s.general_id) AS n_salary_changes
FROM sightings s
GROUP BY general_id
