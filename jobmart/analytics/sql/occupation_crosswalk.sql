-- The observed pairs of occupation and profession codes.
SELECT idesco_level_5, cp2021_id_level_5, count(*) AS n_postings,
    n_postings / sum(n_postings) OVER (PARTITION BY idesco_level_5) AS share_of_occupation,
    n_postings / sum(n_postings) OVER (PARTITION BY cp2021_id_level_5) AS share_of_profession,
    row_number() OVER (PARTITION BY idesco_level_5 ORDER BY n_postings DESC, cp2021_id_level_5) = 1
        AS is_main
FROM fact_postings
WHERE idesco_level_5 <> '' AND cp2021_id_level_5 <> ''
GROUP BY idesco_level_5, cp2021_id_level_5
