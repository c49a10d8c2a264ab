"""Test reports against hand-calculated results. All adverts and employers are synthetic."""

import math
from datetime import date

from jobmart.analytics import duplicates, quality, trends
from jobmart.analytics.demand import unique_postings
from jobmart.jobs.staging import delivery_mix_shift
from tests.builders import catalogued, make_posting, write_tables
from tests.compare import assert_same_rows


def stored(snapshot_id: str, general_id: object, **fields) -> dict:
    region = snapshot_id.partition("_")[0]
    return {
        "snapshot_id": snapshot_id,
        "general_id": str(general_id),
        "region_code": region,
        **fields,
    }


def make_stored_postings(snapshot_id: str, n_postings: int, **fields) -> list[dict]:
    return [stored(snapshot_id, f"{fields}{n}", **fields) for n in range(n_postings)]


def january_date(day: int | None) -> date | None:
    return day and date(2025, 1, day)


def test_open_postings_deduplicates_overlapping_intervals_and_excludes_gaps(
    spark, tmp_path
):
    intervals = [
        ("AA_2025_1", 1, 1, 2),
        ("AA_2025_2", 1, 2, 3),
        ("AA_2025_3", 1, 6, 30),
        ("AA_2025_1", 2, 2, 2),
        ("AA_2025_1", 3, 9, 8),
        ("AA_2025_1", 4, 4, None),
        ("BB_2025_1", 1, 3, 9),
    ]
    postings = [
        stored(
            snapshot_id,
            advert_id,
            grab_date=january_date(start),
            expire_date=january_date(end),
        )
        for snapshot_id, advert_id, start, end in intervals
    ]
    daily_counts = [(1, 1, 1), (2, 2, 1), (3, 1, 0), (4, 0, 0), (5, 0, 0), (6, 1, 0)]
    assert_same_rows(
        trends.open_postings_by_day(
            spark, write_tables(tmp_path, fact_postings=postings)
        ),
        [
            *(("AA", january_date(day), *counts) for day, *counts in daily_counts),
            ("BB", january_date(3), 1, 1),
        ],
    )


def test_advert_history_is_chronological_and_ignores_invalid_salaries(spark, tmp_path):
    salaries = {
        "AA_2024_12": 100.0,
        "AA_2025_1": None,
        "BB_2025_1": 100.0,
        "AA_2025_9": math.inf,
        "AA_2025_10": 120.0,
        "BB_2025_10": 100.0,
    }
    postings = [
        stored(snapshot_id, 1, salaryvalue=value)
        for snapshot_id, value in salaries.items()
    ]
    postings += [
        stored("CC_2030_1", 1),
        stored("CC_2030_1", 3),
        stored("AA_2025_9", "01"),
    ]
    data_dir = write_tables(
        tmp_path, fact_postings=postings, dim_snapshot=catalogued(*salaries)
    )
    assert_same_rows(
        trends.advert_history(spark, data_dir),
        [
            ("1", "AA_2024_12", "BB_2025_10", 6, 2, 2, 2),
            ("01", "AA_2025_9", "AA_2025_9", 1, 1, 1, 0),
        ],
    )


def test_demand_trend_distinguishes_zero_demand_from_missing_snapshot(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_snapshot=catalogued("AA_2024_1", "AA_2024_12", "AA_2025_1", "BB_2025_1"),
        dim_esco_occupation=[{"idesco_level_5": "1.1", "idesco_level_4": "1"}],
        fact_postings=[
            *make_stored_postings("AA_2024_1", 4, idesco_level_5="1.1"),
            *make_stored_postings("AA_2024_12", 2, idesco_level_5="1.1"),
            *make_stored_postings("AA_2025_1", 3, idesco_level_5="1.1"),
            *make_stored_postings("AA_2025_1", 1, idesco_level_5="unknown"),
            *make_stored_postings("AA_2025_1", 1),
            *make_stored_postings("BB_2025_1", 1, idesco_level_5="1.1"),
            *make_stored_postings("BB_2024_12", 5, idesco_level_5="1.1"),
        ],
    )
    assert_same_rows(
        trends.monthly_demand_trend(spark, data_dir),
        [
            ("AA", "1", 2024, 1, 4, None, None, None, None),
            ("AA", "1", 2024, 12, 2, None, None, None, None),
            ("AA", "1", 2025, 1, 3, 2, 4, 0.5, -0.25),
            ("AA", None, 2025, 1, 2, 0, 0, None, None),
            ("BB", "1", 2025, 1, 1, None, None, None, None),
        ],
    )


def test_coverage_break_requires_over_twofold_change_and_at_least_ten_postings(
    spark, tmp_path
):
    volumes = {1: 10, 2: 5, 4: 11, 5: 0, 6: 9, 7: 1}
    postings = [
        row
        for month, n in volumes.items()
        for row in make_stored_postings(f"AA_2025_{month}", n, source="b")
    ]
    postings += make_stored_postings("AA_2025_1", 20, source="") + make_stored_postings(
        "AA_2025_3", 20, source="uncatalogued"
    )
    catalogue = catalogued(*(f"AA_2025_{month}" for month in volumes))
    data_dir = write_tables(tmp_path, fact_postings=postings, dim_snapshot=catalogue)
    expected = [
        (1, 10, None, "none"),
        (2, 5, 10, "none"),
        (4, 11, 5, "jump"),
        (5, 0, 11, "drop"),
        (6, 9, 0, "none"),
        (7, 1, 9, "none"),
    ]
    result = quality.source_coverage_breaks(spark, data_dir)
    assert_same_rows(result, [("b", 2025, *row) for row in expected])


def test_reposts_cluster_transitively_and_each_vacancy_counts_as_new_once(
    spark, tmp_path
):
    # Snapshot ID, advert ID, day, company and city, followed by the expected cluster ID and size.
    cases = [
        ("AA_2025_9", "9", 1, "Acme", "t", "10", 5),
        ("AA_2025_9", "10", 8, " ACME ", "t", "10", 5),
        ("AA_2025_10", "11", 15, "acme", "t", "10", 5),
        ("BB_2025_10", "11", 20, "Beta", "u", "10", 5),
        ("BB_2025_10", "12", 27, "Beta", "u", "10", 5),
        ("AA_2025_10", "13", 23, "Acme", "t", "13", 1),
        ("AA_2025_9", "14", None, "Acme", "t", "14", 1),
        ("AA_2025_9", "15", 1, "Acme", "", "15", 1),
        ("AA_2025_9", "16", 1, "Acme", "", "16", 1),
    ]
    postings = [
        stored(
            *key,
            grab_date=january_date(day),
            companyname=company,
            idcity=city,
            idesco_level_5="1.1",
        )
        for *key, day, company, city, _, _ in cases
    ]
    catalogue = catalogued("AA_2025_9", "AA_2025_10", "BB_2025_10")
    data_dir = write_tables(tmp_path, fact_postings=postings, dim_snapshot=catalogue)
    clusters = duplicates.repost_clusters(spark, data_dir)
    assert_same_rows(clusters, [case[:2] + case[-2:] for case in cases])
    assert_same_rows(
        duplicates.vacancies_per_snapshot(spark, data_dir),
        [("AA_2025_9", 5, 4, 4), ("AA_2025_10", 2, 2, 1), ("BB_2025_10", 2, 1, 0)],
    )


def test_unique_postings_counts_distinct_adverts_per_region_and_overall(
    spark, tmp_path
):
    keys = [("AA_2025_1", 1), ("AA_2025_2", 1), ("BB_2025_1", 1), ("BB_2025_1", 2)]
    data_dir = write_tables(tmp_path, fact_postings=[stored(*key) for key in keys])
    assert_same_rows(
        unique_postings(spark, data_dir),
        [("AA", 2, 1, 2), ("BB", 2, 2, 1), (None, 4, 2, 3)],
    )


def test_delivery_mix_shift_uses_latest_prior_month_in_region_as_baseline(
    spark, tmp_path
):
    delivery_rows = [
        ("AA_2025_11", "1", "a"),
        ("AA_2025_11", "2", ""),
        ("BB_2025_11", "1", "a"),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_snapshot=catalogued("AA_2025_9", "AA_2025_10", "AA_2025_11"),
        fact_postings=make_stored_postings("AA_2025_10", 3, idcontract="a")
        + make_stored_postings("AA_2025_10", 1),
        drop_postings=[
            make_posting(
                advert_id, snapshot_id=snapshot_id, idcontract=code, row_id=row_id
            )
            for row_id, (snapshot_id, advert_id, code) in enumerate(delivery_rows)
        ],
    )
    assert_same_rows(
        delivery_mix_shift(spark, data_dir).filter(
            "dim_table IN ('dim_contract', 'dim_sector')"
        ),
        [
            ("AA_2025_11", "dim_contract", "AA_2025_10", 2, 4, 0.5),
            ("AA_2025_11", "dim_sector", "AA_2025_10", 2, 4, 0.0),
            ("BB_2025_11", "dim_contract", None, 1, 0, None),
            ("BB_2025_11", "dim_sector", None, 1, 0, None),
        ],
    )
