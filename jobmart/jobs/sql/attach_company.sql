-- The name on each delivered posting's first company record.
WITH companies AS (
    SELECT snapshot_id, general_id, first(companyname ORDER BY row_id) AS companyname,
        count(*) AS n_records
    FROM drop_companies
    GROUP BY ALL
)
SELECT DISTINCT snapshot_id, general_id, companyname, coalesce(n_records, 0) AS n_records
FROM drop_postings LEFT JOIN companies USING (snapshot_id, general_id)
WHERE general_id IS NOT NULL
