-- Each posting with the labels of its ten dimensions.
SELECT general_id::BIGINT AS general_id,
    year(grab_date) AS year_grab_date, month(grab_date) AS month_grab_date,
    day(grab_date) AS day_grab_date, year(expire_date) AS year_expire_date,
    month(expire_date) AS month_expire_date, day(expire_date) AS day_expire_date,
    idcity, idprovince, idregion, idmacro_region, idcountry,
    city, province, region, macro_region, country,
    idcontract, c.dim_label AS contract, ideducational_level, e.dim_label AS educational_level,
    idsector, sector, idmacro_sector, macro_sector, idcategory_sector, category_sector,
    idexperience, x.dim_label AS experience, idworking_hours, h.dim_label AS working_hours,
    idsalary, b.dim_label AS salary, salaryvalue,
    cp2021_id_level_5, p.cp2021_id_level_4, p.cp2021_id_level_3, p.cp2021_id_level_2,
    p.cp2021_id_level_1, p.dim_label AS cp2021_level_5, p.cp2021_level_4, p.cp2021_level_3,
    p.cp2021_level_2, p.cp2021_level_1, source, s.source_category_analysis, s.source_relevance,
    idesco_level_4, idesco_level_5, uri, esco_level_5, esco_level_4,
    snapshot_id, region_code, companyname
FROM fact_postings
LEFT JOIN dim_geography USING (idcity)
LEFT JOIN dim_sector USING (idsector)
LEFT JOIN dim_esco_occupation USING (idesco_level_5)
LEFT JOIN dim_lookups c ON c.dim_table = 'dim_contract' AND c.dim_key = idcontract
LEFT JOIN dim_lookups e ON e.dim_table = 'dim_education' AND e.dim_key = ideducational_level
LEFT JOIN dim_lookups x ON x.dim_table = 'dim_experience' AND x.dim_key = idexperience
LEFT JOIN dim_lookups h ON h.dim_table = 'dim_working_hours' AND h.dim_key = idworking_hours
LEFT JOIN dim_lookups b ON b.dim_table = 'dim_salary' AND b.dim_key = idsalary
LEFT JOIN dim_lookups p ON p.dim_table = 'dim_cp2021' AND p.dim_key = cp2021_id_level_5
LEFT JOIN dim_lookups s ON s.dim_table = 'dim_source' AND s.dim_key = source
