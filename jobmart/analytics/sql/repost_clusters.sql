-- Each posting with the least advert that a chain of reposts connects it to.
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
)
SELECT snapshot_id, general_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM fact_postings JOIN clusters USING (general_id)
