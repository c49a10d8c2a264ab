-- Each skill's share of postings in the latest three months and before them.
WITH latest AS (
    SELECT DISTINCT year, month, true AS found FROM dim_snapshot ORDER BY ALL DESC LIMIT 3
), dated AS (
    SELECT idescoskill_level_3, (snapshot_id, general_id) AS posting, found IS NOT NULL AS recent
    FROM fact_skills JOIN dim_snapshot USING (snapshot_id) LEFT JOIN latest USING (year, month)
), shares AS (
    SELECT idescoskill_level_3,
        count(*) FILTER (recent) AS n_recent, count(*) FILTER (NOT recent) AS n_earlier,
        n_recent / (SELECT nullif(count(DISTINCT posting), 0) FROM dated WHERE recent)
            AS recent_share,
        n_earlier / (SELECT nullif(count(DISTINCT posting), 0) FROM dated WHERE NOT recent)
            AS earlier_share
    FROM dated
    GROUP BY idescoskill_level_3
)
SELECT *, recent_share / nullif(earlier_share, 0) AS growth FROM shares
