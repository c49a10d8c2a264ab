"""Test the advertised pay index against a worked example and a dense least-squares fit."""

import math
from collections import defaultdict

import numpy as np
import pytest

from jobmart.analytics.pay import JOB_TYPE_COLUMNS, advertised_pay_index
from tests.builders import catalogued, write_tables
from tests.compare import assert_same_rows, read_labelled_postings


def reference_pay_index(region: str, postings: list[dict]) -> list[tuple]:
    periods = [(row["year"], row["month"]) for row in postings]
    job_types = [tuple(row[name] for name in JOB_TYPE_COLUMNS) for row in postings]
    months = sorted(set(periods))
    columns = [*months[1:], *set(job_types)]
    design = np.array(
        [[column in row for column in columns] for row in zip(periods, job_types)],
        float,
    )
    log_pay = np.log([row["pay"] for row in postings])
    pseudoinverse = np.linalg.pinv(design, rtol=1e-10)
    # An effect is identifiable if and only if the fit can recover it.
    effects = [0, *(pseudoinverse @ log_pay)]
    is_identifiable = [True, *np.isclose(np.diag(pseudoinverse @ design), 1)]
    means = [
        log_pay[[period == month for period in periods]].mean() for month in months
    ]
    return [
        (region, *month, periods.count(month), 100 * math.exp(mean - means[0]))
        + (100 * math.exp(effect) if identifiable else None,)
        for month, mean, effect, identifiable in zip(
            months, means, effects, is_identifiable
        )
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_pay_index_matches_dense_least_squares_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    by_region = defaultdict(list)
    for row in read_labelled_postings(data_dir).values():
        if row["pay"] and row["year"]:
            by_region[row["region_code"]].append(row)
    expected = [
        row
        for region, postings in by_region.items()
        for row in reference_pay_index(region, postings)
    ]
    assert_same_rows(advertised_pay_index(spark, data_dir), expected)


def test_job_mix_shift_affects_only_raw_index(spark, tmp_path):
    salaries = [
        (1, "cook", 100.0),
        (2, "cook", 110.0),
        (2, "pilot", 440.0),
        (3, "pilot", 480.0),
    ]
    postings = [
        {
            "snapshot_id": f"AA_2025_{month}",
            "region_code": "AA",
            JOB_TYPE_COLUMNS[0]: job,
            "salaryvalue": pay,
        }
        for month, job, pay in [*salaries, (4, "judge", 900.0)]
    ]
    snapshot_rows = catalogued(*(f"AA_2025_{month}" for month in range(1, 5)))
    index_df = advertised_pay_index(
        spark,
        write_tables(tmp_path, fact_postings=postings, dim_snapshot=snapshot_rows),
    )
    assert_same_rows(
        index_df.select("month", "raw_index", "adjusted_index"),
        [(1, 100.0, 100.0), (2, 220.0, 110.0), (3, 480.0, 120.0), (4, 900.0, None)],
    )
