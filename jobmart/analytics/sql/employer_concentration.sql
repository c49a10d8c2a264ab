-- The employers' concentration in each regional market for an occupation.
WITH employers AS (
    SELECT region_code, idesco_level_4, lower(trim(companyname, ' ')) AS employer, count(*) AS n,
        n / sum(n) OVER (PARTITION BY region_code, idesco_level_4) AS share
    FROM fact_postings LEFT JOIN dim_esco_occupation USING (idesco_level_5)
    WHERE employer <> ''
    GROUP BY region_code, idesco_level_4, employer
)
SELECT region_code, idesco_level_4, sum(n)::BIGINT AS n_postings, count(*) AS n_employers,
    sum(share * share) AS hhi, first(employer ORDER BY n DESC, employer) AS top_employer,
    max(share) AS top_share
FROM employers
GROUP BY ALL
