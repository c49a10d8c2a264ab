-- The size of the default export's three datasets, and the adverts that each lacks.
WITH selected AS (
    SELECT p.*, general_id::BIGINT AS advert
    FROM fact_postings p JOIN dim_snapshot USING (snapshot_id)
    WHERE p.region_code IN ('ITC4', 'ITK1') AND year = 2025
), sizes(dataset, n_rows, n_adverts) AS (
    SELECT 'postings', count(*), count(DISTINCT advert) FROM selected
    UNION ALL
    SELECT 'skills', count(*), count(DISTINCT advert)
    FROM selected JOIN fact_skills USING (snapshot_id, general_id)
    UNION ALL
    SELECT 'companies', count(*), count(DISTINCT advert) FROM selected WHERE companyname <> ''
)
SELECT *, (SELECT count(DISTINCT advert) FROM selected) - n_adverts AS n_missing,
    0::BIGINT AS n_extra
FROM sizes
