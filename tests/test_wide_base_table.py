"""Test each feature group in the wide base table against its reference SQL, by column prefix."""

import pytest
from pyspark.sql.functions import col

from monthmill import jobs
from monthmill.functions.calendar import add_months
from monthmill.jobs.dates import DEFAULT_RUN
from monthmill.jobs.definitions import defining_sql, read_job_sql
from tests.compare import assert_matches_sql

# Each reference query reads the combined legacy and current snapshots instead of only the current ones.
POOLED_SNAPSHOTS_SQL = read_job_sql(jobs.build_wide_base_table, "pooled_snapshots")
YEAR = tuple(DEFAULT_RUN.year)

FEATURES = {
    "arrears": defining_sql(jobs.build_arrears_history),
    "mix": defining_sql(jobs.build_product_mix),
    "pay": defining_sql(jobs.build_payment_features),
    "session": defining_sql(jobs.build_session_features),
    "intent": defining_sql(jobs.build_intent_features),
    "label": defining_sql(jobs.build_arrears_target),
    "profile": defining_sql(jobs.build_customer_attributes),
    "recency": defining_sql(jobs.build_recency_features),
    "signed": read_job_sql(jobs.build_wide_base_table, "wide_signings"),
    "web": read_job_sql(jobs.build_wide_base_table, "wide_web_activity"),
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def built(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, jobs.build_wide_base_table(spark, data_dir)


@pytest.mark.parametrize("prefix", FEATURES)
def test_features_match_reference_sql_for_each_population_row(built, prefix):
    data_dir, wide_df = built
    feature_columns = [
        col(name).alias(name.removeprefix(f"{prefix}_"))
        for name in wide_df.columns
        if name.startswith(f"{prefix}_")
    ]
    expected_sql = f"""
        WITH publico_layout9 AS ({POOLED_SNAPSHOTS_SQL}),
        members AS (
            SELECT DISTINCT customer_id, anomes FROM publico_layout9
            WHERE customer_id IS NOT NULL AND anomes IN {YEAR})
        FROM members LEFT JOIN ({FEATURES[prefix]}) USING (customer_id, anomes)"""
    assert_matches_sql(
        wide_df.select("customer_id", "anomes", *feature_columns),
        data_dir,
        expected_sql,
    )


def test_label_arrears_and_mix_are_consistent_with_base_columns(built):
    rows_by_key = {
        (row["customer_id"], row["anomes"]): row
        for row in built[1].toArrow().to_pylist()
    }
    for (customer_id, month), row in rows_by_key.items():
        future_rows = [
            rows_by_key.get((customer_id, add_months(month, offset)), {})
            for offset in (1, 2, 3)
        ]
        if any(
            (future_row.get("max_days_past_due") or 0) > 30
            for future_row in future_rows
        ):
            assert row["label_target"] == 1
        elif add_months(month, 3) in YEAR:
            assert row["label_target"] != 1
        assert row["arrears_months_seen_6m"] >= 1
        if row["max_days_past_due"] is not None:
            assert row["arrears_max_days_3m"] >= row["max_days_past_due"]
        product_balances = (
            row[name]
            for name in row
            if name.startswith("mix_") and name.endswith("_cents")
        )
        assert sum(product_balances) == row["balance_cents"]


def test_missing_sources_flags_month_without_legacy_data(built):
    flagged_df = built[1].select("anomes", "missing_sources").dropna().distinct()
    assert flagged_df.collect() == [("202408", "publico_layout7")]
