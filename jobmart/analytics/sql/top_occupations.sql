-- The ten most advertised level-4 occupations of each snapshot.
SELECT snapshot_id,
    (row_number() OVER (
        PARTITION BY snapshot_id
        ORDER BY count(*) DESC, idesco_level_4 NULLS LAST, esco_level_4 NULLS LAST
    ))::INT AS position,
    idesco_level_4, esco_level_4, count(*) AS n_postings
FROM fact_postings LEFT JOIN dim_esco_occupation USING (idesco_level_5)
GROUP BY snapshot_id, idesco_level_4, esco_level_4
QUALIFY position <= 10
