-- The stored dimension entries, and the new ones as their least snapshot defines them.
WITH numbered AS (
    SELECT *,
        try_cast(regexp_extract(year_grab_date, '^[0-9]{1,4}$') AS INT) AS y,
        try_cast(regexp_extract(month_grab_date, '^[0-9]{1,4}$') AS INT) AS m,
        try_cast(regexp_extract(day_grab_date, '^[0-9]{1,4}$') AS INT) AS d
    FROM drop_postings
    WHERE general_id IS NOT NULL
), kept AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id, general_id) AS n_records
    FROM numbered
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_id, general_id
        ORDER BY y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) = 1
), stored(dim_table, dim_key, attributes) AS (
    SELECT 'dim_geography', idcity,
        [city, idprovince, province, idregion, region, idmacro_region, macro_region, idcountry,
            country]
    FROM dim_geography
    UNION ALL
    SELECT 'dim_sector', idsector,
        [sector, idmacro_sector, macro_sector, idcategory_sector, category_sector]
    FROM dim_sector
    UNION ALL
    SELECT 'dim_esco_occupation', idesco_level_5, [esco_level_5, idesco_level_4, esco_level_4, uri]
    FROM dim_esco_occupation
    UNION ALL
    SELECT dim_table, dim_key,
        [dim_label, cp2021_id_level_4, cp2021_level_4, cp2021_id_level_3, cp2021_level_3,
            cp2021_id_level_2, cp2021_level_2, cp2021_id_level_1, cp2021_level_1]
    FROM dim_lookups WHERE dim_table = 'dim_cp2021'
    UNION ALL
    SELECT dim_table, dim_key, [source_category_analysis, source_relevance]
    FROM dim_lookups WHERE dim_table = 'dim_source'
    UNION ALL
    SELECT dim_table, dim_key, [dim_label]
    FROM dim_lookups WHERE dim_table IN (
        'dim_contract', 'dim_education', 'dim_experience', 'dim_working_hours', 'dim_salary'
    )
), delivered AS (
    SELECT entry.*, snapshot_id
    FROM kept, LATERAL (VALUES
        ('dim_geography', idcity, [city, idprovince, province, idregion, region, idmacro_region,
            macro_region, idcountry, country]),
        ('dim_contract', idcontract, [contract]),
        ('dim_education', ideducational_level, [educational_level]),
        ('dim_sector', idsector, [sector, idmacro_sector, macro_sector, idcategory_sector,
            category_sector]),
        ('dim_experience', idexperience, [experience]),
        ('dim_working_hours', idworking_hours, [working_hours]),
        ('dim_salary', idsalary, [salary]),
        ('dim_esco_occupation', idesco_level_5, [esco_level_5, idesco_level_4, esco_level_4,
            uri]),
        ('dim_cp2021', cp2021_id_level_5, [cp2021_level_5, cp2021_id_level_4, cp2021_level_4,
            cp2021_id_level_3, cp2021_level_3, cp2021_id_level_2, cp2021_level_2,
            cp2021_id_level_1, cp2021_level_1]),
        ('dim_source', source, [source_category_analysis, source_relevance])
    ) AS entry(dim_table, dim_key, attributes)
    WHERE dim_key <> '' OR (dim_key = '' AND dim_table NOT IN (
        'dim_geography', 'dim_cp2021', 'dim_esco_occupation', 'dim_source'
    ))
    QUALIFY row_number() OVER (
        PARTITION BY dim_table, dim_key
        ORDER BY snapshot_id, y DESC NULLS FIRST, m DESC NULLS FIRST, d DESC NULLS FIRST, row_id
    ) = 1
)
SELECT *, NULL::VARCHAR AS added_by FROM stored
UNION ALL
FROM delivered ANTI JOIN stored USING (dim_table, dim_key)
