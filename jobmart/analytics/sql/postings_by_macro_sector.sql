-- Postings per snapshot and macro-sector.
SELECT snapshot_id, idmacro_sector, count(*) AS n_postings
FROM fact_postings LEFT JOIN dim_sector USING (idsector)
GROUP BY ALL
