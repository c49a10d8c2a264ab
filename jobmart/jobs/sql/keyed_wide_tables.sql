-- Where each advert's rows lie when the wide tables are in id order.
WITH adverts AS (
    SELECT dataset, general_id::BIGINT AS general_id, count(*) AS n_rows
    FROM (
        SELECT 'postings' AS dataset, general_id FROM fact_postings
        UNION ALL SELECT 'skills', general_id FROM fact_skills
        UNION ALL SELECT 'companies', general_id FROM fact_postings WHERE companyname <> ''
    )
    GROUP BY 1, 2
)
SELECT *,
    (sum(n_rows) OVER up_to_here - n_rows + 1)::BIGINT AS first_position,
    (sum(n_rows) OVER up_to_here)::BIGINT AS last_position
FROM adverts
WINDOW up_to_here AS (PARTITION BY dataset ORDER BY general_id)
