-- The postings that meet each of the default requests.
SELECT request, snapshot_id, general_id, p.region_code, grab_date
FROM fact_postings p JOIN dim_snapshot USING (snapshot_id), LATERAL (VALUES
    ('winter', year IN (2025, 2026) AND month IN (1, 2)),
    ('august', month = 8),
    ('listed', year = 2025 AND snapshot_id IN ('ITC4_2025_3', 'ITC4_2026_2')),
    ('future', year = 2099),
    ('nothing', false)
) AS requests(request, met)
WHERE met
