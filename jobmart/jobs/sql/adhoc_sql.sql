-- The postings of 2025 by province and contract, and how many ask for an ICT skill.
SELECT idprovince, dim_label AS contract, count(*) AS n_postings,
    count(*) FILTER (EXISTS (
        FROM fact_skills s JOIN dim_esco_skill USING (idescoskill_level_3)
        WHERE s.snapshot_id = p.snapshot_id AND s.general_id = p.general_id AND esco_v0101_ict = 'Y'
    )) AS n_ict_postings
FROM fact_postings p
JOIN dim_snapshot USING (snapshot_id)
LEFT JOIN dim_geography USING (idcity)
LEFT JOIN dim_lookups ON dim_table = 'dim_contract' AND dim_key = idcontract
WHERE year = 2025
GROUP BY idprovince, dim_label
