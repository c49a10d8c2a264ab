-- Postings, adverts and snapshots per region and in all.
SELECT region_code, count(*) AS n_postings, count(DISTINCT general_id) AS n_adverts,
    count(DISTINCT snapshot_id) AS n_snapshots
FROM fact_postings
GROUP BY ROLLUP (region_code)
