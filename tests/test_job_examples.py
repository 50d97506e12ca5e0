"""Example-based tests for rules that random data rarely exercises. All rows are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from monthmill import jobs
from monthmill.jobs.raw import COLUMNS
from tests.awkward_tables import TICK, write_tables
from tests.compare import list_stored_months, collect_sorted_rows

NEW_YEAR = datetime(2025, 1, 1)
WINDOW = ("202411", "202412", "202501")


@pytest.fixture
def tables(tmp_path):
    """Write raw tables from partial rows, defaulting IDs to 1, 2, ... and other columns to null."""

    def fill_defaults(table_name, default_id, values):
        id_column, *other_columns = COLUMNS[table_name]
        return (values.get(id_column, default_id), *map(values.get, other_columns))

    def write_raw_tables(**partial_tables):
        rows_by_table = {
            name: [
                fill_defaults(name, row_id, values)
                for row_id, values in enumerate(rows, start=1)
            ]
            for name, rows in partial_tables.items()
        }
        return write_tables(tmp_path, **rows_by_table)

    return write_raw_tables


def make_snapshot_row(contract_id, anomes, **overrides):
    return dict(contract_id=contract_id, anomes=anomes, loaded_at=NEW_YEAR) | overrides


def make_legacy_row(contract_no, ref_month, **overrides):
    return (
        dict(contract_no=contract_no, ref_month=int(ref_month), load_ts=NEW_YEAR)
        | overrides
    )


def payment(contract_id, amount, **overrides):
    timestamps = dict(paid_at=NEW_YEAR, posted_at=NEW_YEAR)
    return (
        dict(contract_id=contract_id, amount=Decimal(amount)) | timestamps | overrides
    )


def contract(customer_id, **overrides):
    return dict(customer_id=customer_id, signed_at=NEW_YEAR) | overrides


def test_tied_product_families_share_rank_and_skip_next_rank(spark, tables):
    data_dir = tables(
        credit_products=[
            dict(product_code=name, product_family=name) for name in ("card", "home")
        ],
        credit_contracts=[
            contract(7, product_code="card"),
            contract(7, product_code="home"),
        ],
        payments=[payment(1, 5), payment(2, 5), payment(404, 1)],
    )
    assert collect_sorted_rows(jobs.rank_product_families(spark, data_dir)) == [
        ("202501", "card", 1, 1, 500, 1),
        ("202501", "home", 1, 1, 500, 1),
        ("202501", "unknown", 1, 0, 100, 3),
    ]


def test_cutoff_excludes_payments_posted_after_process_month(spark, tables):
    due = date(2024, 12, 5)
    data_dir = tables(
        credit_contracts=[contract(7, channel="dealer's desk")],
        payments=[
            payment(1, 1, due_date=due, posted_at=ts)
            for ts in (NEW_YEAR - TICK, NEW_YEAR)
        ],
    )
    payments_df = jobs.select_channel_payments(spark, data_dir)
    assert collect_sorted_rows(payments_df) == [(7, "202412", 1, 100, "202412")]


def test_reconciliation_uses_null_safe_equality(spark, tables):
    data_dir = tables(
        publico_layout7=[
            make_legacy_row(contract_no, 202501, balance_cents=150)
            for contract_no in (1, 2, 3)
        ],
        publico_layout9=[
            make_snapshot_row(1, "202501", balance=Decimal("1.50")),
            make_snapshot_row(2, "202501", balance=Decimal("1.50"), days_past_due=0),
            make_snapshot_row(4, "202501"),
        ],
    )
    assert collect_sorted_rows(
        jobs.reconcile_layouts(spark, data_dir).drop("anomes")
    ) == [
        (1, "equal", 0, None),
        (2, "differs", 0, None),
        (3, "only_layout7", None, None),
        (4, "only_layout9", None, None),
    ]


def test_snapshot_correction_can_unassign_or_reassign_contract(spark, tables):
    data_dir = tables(
        publico_layout7=[make_legacy_row(1, month, client_no=7) for month in WINDOW],
        publico_layout9=[
            *(
                make_snapshot_row(2, month, customer_id=8, balance=Decimal(1))
                for month in WINDOW
            ),
            make_snapshot_row(2, "202412", loaded_at=NEW_YEAR + TICK),
            make_snapshot_row(1, "202501", loaded_at=NEW_YEAR - TICK, customer_id=8),
        ],
    )
    assert collect_sorted_rows(jobs.build_population(spark, data_dir)) == [
        (7, 1, None, None, "202411"),
        (7, 1, None, None, "202412"),
        (8, 1, 100, None, "202411"),
        (8, 2, 100, None, "202501"),
    ]


def test_balances_summing_to_zero_have_ranks_and_null_shares(spark, tables):
    balances = [Decimal(700), Decimal(700), None, Decimal(-1400)]
    rows = [
        make_snapshot_row(i, "202501", customer_id=i, balance=b)
        for i, b in enumerate(balances)
    ]
    ranks_df = jobs.backfill_balance_ranks(spark, tables(publico_layout9=rows))
    assert [row[2:4] for row in collect_sorted_rows(ranks_df)] == [
        (1, None),
        (1, None),
        (3, None),
        (4, None),
    ]


def test_snapshot_window_advances_when_open_month_has_data(spark, tables):
    data_dir = tables(
        publico_layout9=[make_snapshot_row(1, month) for month in (*WINDOW, "202502")]
    )
    snapshots_df = jobs.build_latest_complete_snapshots(spark, data_dir)
    assert [row[-1] for row in collect_sorted_rows(snapshots_df)] == [
        "202412",
        "202501",
        "202502",
    ]


@pytest.mark.parametrize(
    ("bad_month", "base_months"),
    [
        ("202410", ["202411", "202412", "202501"]),
        ("202411", []),
        ("202412", ["202409", "202410", "202411"]),
    ],
)
def test_malformed_date_blocks_only_runs_covering_its_month(
    spark, tables, warehouse, bad_month, base_months
):
    valid_rows = [
        make_legacy_row(1, month, next_due="31/01/2025")
        for month in ("202409", "202410", *WINDOW)
    ]
    data_dir = tables(
        publico_layout7=[*valid_rows, make_legacy_row(2, bad_month, next_due="")]
    )
    base_df = jobs.keep_last_good_base_table(spark, data_dir, warehouse)
    assert [row[-1] for row in collect_sorted_rows(base_df)] == base_months
    assert list_stored_months(warehouse.table("dues")) == set(WINDOW) - {bad_month}


def test_model_build_continues_after_primary_table_fails(spark, tables):
    payment_times = [datetime(2024, 11, 1), datetime(2024, 12, 1), NEW_YEAR]
    data_dir = tables(
        credit_contracts=[contract(7)],
        payments=[
            payment(contract_id, 1, paid_at=ts)
            for contract_id, ts in enumerate(payment_times, start=1)
        ],
    )
    report_df = jobs.run_described_model(spark, data_dir)
    assert report_df.filter("state = 'fail' AND n_rows IS NULL").count() == 9
    assert collect_sorted_rows(
        report_df.filter("state = 'success'").select("period_id", "n_rows")
    ) == [
        ("pay/anomes=202411", 1),
        ("pay/anomes=202412", 0),
        ("pay/anomes=202501", 0),
    ]


def test_signing_lookback_window_includes_start_and_excludes_end(spark, tables):
    window_start = NEW_YEAR - timedelta(days=7)
    event_times = [
        window_start - TICK,
        window_start,
        NEW_YEAR - TICK,
        NEW_YEAR - TICK,
        NEW_YEAR,
    ]
    data_dir = tables(
        credit_contracts=[contract(7), contract(8)],
        web_events=[
            dict(customer_id=7, event_ts=ts, traffic_source="ads") for ts in event_times
        ],
    )
    assert collect_sorted_rows(jobs.build_contract_web_touch(spark, data_dir)) == [
        (1, 3, 4, "ads", "202501"),
        (2, 0, None, None, "202501"),
    ]


def test_population_stability_for_single_contract_rating_change(spark, tables):
    rows = [make_snapshot_row(1, "202412", rating="A"), make_snapshot_row(1, "202501")]
    assert collect_sorted_rows(
        jobs.measure_population_stability(spark, tables(publico_layout9=rows))
    ) == [
        ("days_past_due", 1, 0),
        ("product_code", 1, 0),
        ("rating", 2, pytest.approx(2 * (0.75 - 0.25) * math.log(0.75 / 0.25))),
    ]
