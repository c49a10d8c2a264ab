-- Postings and adverts at each level of the geography.
SELECT level, code, count(*) AS n_postings, count(DISTINCT general_id) AS n_adverts,
    count(*) / (SELECT count(*) FROM fact_postings) AS share
FROM fact_postings p LEFT JOIN dim_geography g ON g.idcity = p.idcity, LATERAL (VALUES
    ('city', g.idcity), ('province', idprovince), ('region', idregion),
    ('macro_region', idmacro_region), ('country', idcountry)
) AS levels(level, code)
GROUP BY level, code
