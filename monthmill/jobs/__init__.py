"""Consumer lending jobs, built on the rest of the library.

Every job listed here takes a session and the raw table directory, and returns a DataFrame.
Jobs that write tables also take a ``warehouse``, which defaults to a new scratch warehouse.
Jobs that process specific months take them from a ``run``. Jobs for other inputs, such as
streams, file deliveries and individual loads, are in ``streams``, ``bureau`` and ``upkeep``.
"""

from monthmill.jobs.base_tables.described import run_described_model
from monthmill.jobs.base_tables.dues import keep_last_good_base_table
from monthmill.jobs.base_tables.lagged import build_lagged_base_table
from monthmill.jobs.base_tables.standard import (
    build_audience_base_tables,
    build_base_table,
)
from monthmill.jobs.base_tables.wide import build_wide_base_table
from monthmill.jobs.exports.extracts import (
    compare_compressions,
    export_contracts_as_csv,
    export_events_as_json,
    export_events_as_parquet,
    export_payments_by_branch,
)
from monthmill.jobs.features.arrears import build_arrears_history, build_arrears_target
from monthmill.jobs.features.customers import (
    build_customer_attributes,
    build_recency_features,
)
from monthmill.jobs.features.payments import build_payment_features
from monthmill.jobs.features.products import build_product_mix
from monthmill.jobs.features.web import (
    build_contract_web_touch,
    build_intent_features,
    build_session_features,
)
from monthmill.jobs.operations.descriptions import (
    order_table_builds,
    validate_descriptions,
)
from monthmill.jobs.operations.outcomes import check_run_gates, list_blocked_tables
from monthmill.jobs.portfolio.arrears import (
    count_audience_transitions,
    find_arrears_spells,
    follow_vintages,
)
from monthmill.jobs.portfolio.balances import estimate_balance_quantiles
from monthmill.jobs.portfolio.renegotiations import trace_renegotiations
from monthmill.jobs.primary.balance_ranks import backfill_balance_ranks
from monthmill.jobs.primary.described import (
    build_described_audiences,
    build_described_table,
)
from monthmill.jobs.primary.dues import backfill_dues, backfill_dues_with_retry
from monthmill.jobs.primary.payments import (
    append_payment_month,
    overwrite_payment_window,
)
from monthmill.jobs.primary.population import (
    build_audience_tables,
    build_latest_complete_snapshots,
    build_population,
)
from monthmill.jobs.primary.signings import build_signing_totals, build_signings_as_text
from monthmill.jobs.primary.system_change import backfill_across_systems
from monthmill.jobs.primary.web_activity import build_web_activity
from monthmill.jobs.quality.completeness import (
    check_source_months,
    report_late_arrivals,
)
from monthmill.jobs.quality.keys import (
    count_dangling_references,
    find_repeated_keys,
    report_feature_coverage,
)
from monthmill.jobs.quality.snapshots import (
    diff_population_builds,
    measure_population_stability,
    profile_snapshot_months,
    reconcile_layouts,
)
from monthmill.jobs.scoring.next_month import score_arrears_risk, score_cure_chance
from monthmill.jobs.scoring.screening import backtest_rating, screen_features
from monthmill.jobs.selections.sources import (
    pool_snapshot_layouts,
    select_trailing_events,
)
from monthmill.jobs.selections.templates import (
    rank_product_families,
    select_channel_payments,
    select_payments_by_method,
)
from monthmill.jobs.upkeep.refreshes import refresh_late_payments, roll_web_window
from monthmill.jobs.upkeep.snapshots import migrate_legacy_layout
from monthmill.jobs.visitors.identity import group_visitor_identities
from monthmill.jobs.visitors.reach import estimate_monthly_reach

__all__ = [
    "append_payment_month",
    "backfill_across_systems",
    "backfill_balance_ranks",
    "backfill_dues",
    "backfill_dues_with_retry",
    "backtest_rating",
    "build_arrears_history",
    "build_arrears_target",
    "build_audience_base_tables",
    "build_audience_tables",
    "build_base_table",
    "build_contract_web_touch",
    "build_customer_attributes",
    "build_described_audiences",
    "build_described_table",
    "build_intent_features",
    "build_lagged_base_table",
    "build_latest_complete_snapshots",
    "build_payment_features",
    "build_population",
    "build_product_mix",
    "build_recency_features",
    "build_session_features",
    "build_signing_totals",
    "build_signings_as_text",
    "build_web_activity",
    "build_wide_base_table",
    "check_run_gates",
    "check_source_months",
    "compare_compressions",
    "count_audience_transitions",
    "count_dangling_references",
    "diff_population_builds",
    "estimate_balance_quantiles",
    "estimate_monthly_reach",
    "export_contracts_as_csv",
    "export_events_as_json",
    "export_events_as_parquet",
    "export_payments_by_branch",
    "find_arrears_spells",
    "find_repeated_keys",
    "follow_vintages",
    "group_visitor_identities",
    "keep_last_good_base_table",
    "list_blocked_tables",
    "measure_population_stability",
    "migrate_legacy_layout",
    "order_table_builds",
    "overwrite_payment_window",
    "pool_snapshot_layouts",
    "profile_snapshot_months",
    "rank_product_families",
    "reconcile_layouts",
    "refresh_late_payments",
    "report_feature_coverage",
    "report_late_arrivals",
    "roll_web_window",
    "run_described_model",
    "score_arrears_risk",
    "score_cure_chance",
    "screen_features",
    "select_channel_payments",
    "select_payments_by_method",
    "select_trailing_events",
    "trace_renegotiations",
    "validate_descriptions",
]
