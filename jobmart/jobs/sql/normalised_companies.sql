-- The company name of each posting that has one.
SELECT general_id::BIGINT AS general_id, companyname FROM fact_postings WHERE companyname <> ''
