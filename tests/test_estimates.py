"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from monthmill import jobs
from monthmill.jobs.definitions import read_job_sql
from tests.compare import collect_sorted_rows, run_duckdb


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def query_exact_rows(data_dir, job, query_name):
    rows = run_duckdb(data_dir, read_job_sql(job, query_name)).to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def test_reach_is_within_five_percent_or_three_visitors(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir, jobs.estimate_monthly_reach, "exact_monthly_reach"
    )
    estimates = collect_sorted_rows(jobs.estimate_monthly_reach(spark, data_dir))
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=3)


def test_quantiles_are_observed_balances_within_half_percent_rank_error(
    spark, data_dir
):
    exact_rows = query_exact_rows(
        data_dir, jobs.estimate_balance_quantiles, "sorted_balances"
    )
    groups = {(month, audience): balances for month, audience, balances in exact_rows}
    estimates = collect_sorted_rows(jobs.estimate_balance_quantiles(spark, data_dir))
    expected_keys = [
        (*group, pct) for group in sorted(groups) for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in estimates] == expected_keys
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[4]))
    for month, audience, pct, n_contracts, estimate in estimates:
        balances = groups[month, audience]
        assert n_contracts == len(balances) and estimate in balances
        assert bisect_left(balances, estimate) <= (pct + 0.5) / 100 * n_contracts + 1
        assert bisect_right(balances, estimate) >= (pct - 0.5) / 100 * n_contracts - 1
