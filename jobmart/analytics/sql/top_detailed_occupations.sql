-- The ten most advertised level-5 codes of each snapshot.
SELECT snapshot_id,
    (row_number() OVER (
        PARTITION BY snapshot_id ORDER BY count(*) DESC, idesco_level_5 NULLS LAST
    ))::INT AS position,
    idesco_level_5, count(*) AS n_postings
FROM fact_postings
GROUP BY snapshot_id, idesco_level_5
QUALIFY position <= 10
