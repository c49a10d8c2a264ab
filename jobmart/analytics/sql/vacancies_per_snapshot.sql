-- Each catalogued snapshot's postings, vacancies, and vacancies seen for the first time.
WITH RECURSIVE sightings AS (
    SELECT general_id, lower(trim(companyname, ' ')) AS employer, idcity, idesco_level_5, grab_date
    FROM fact_postings
    WHERE employer <> '' AND idcity <> '' AND idesco_level_5 <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.general_id AS here, b.general_id AS there
    FROM sightings a JOIN sightings b USING (employer, idcity, idesco_level_5)
    WHERE abs(a.grab_date - b.grab_date) <= 7
), reached(general_id, origin) AS (
    SELECT general_id, general_id FROM fact_postings
    UNION
    SELECT there, origin FROM reached JOIN links ON here = general_id WHERE origin < there
), clusters AS (
    SELECT general_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
), dated AS (
    SELECT snapshot_id, cluster_id,
        first(snapshot_id) OVER (PARTITION BY cluster_id ORDER BY year * 12 + month, snapshot_id)
            AS first_snapshot
    FROM fact_postings JOIN clusters USING (general_id) JOIN dim_snapshot USING (snapshot_id)
)
SELECT snapshot_id, count(*) AS n_postings, count(DISTINCT cluster_id) AS n_vacancies,
    count(DISTINCT cluster_id) FILTER (first_snapshot = snapshot_id) AS n_new_vacancies
FROM dated
GROUP BY snapshot_id
