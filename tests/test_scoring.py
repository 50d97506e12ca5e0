"""Test the scoring models against outcomes from a holdout month."""

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from monthmill import jobs
from monthmill.jobs.definitions import read_job_sql
from monthmill.jobs.raw import RawTables
from monthmill.operators.classifier import fit_logistic
from tests.compare import collect_sorted_rows, run_duckdb


def scores_with_outcomes(spark, job, data_dir, is_late):
    scores = job(spark, data_dir).toArrow().to_pandas()
    all_outcomes = run_duckdb(
        data_dir, read_job_sql(job, "next_month_outcomes")
    ).to_pandas()
    outcomes = all_outcomes[all_outcomes.is_late == is_late]
    assert sorted(scores.customer_id) == sorted(outcomes.customer_id)
    assert (scores.anomes == "202412").all() and scores.score.between(0, 1).all()
    return pd.merge(scores, outcomes).dropna()


def roc_auc(scored):
    n_pos = scored.outcome.sum()
    n_neg = (1 - scored.outcome).sum()
    return (
        scored.score.rank()[scored.outcome == 1].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


@pytest.mark.parametrize(
    ("job", "late", "least_auc"),
    [(jobs.score_arrears_risk, False, 0.65), (jobs.score_cure_chance, True, 0.70)],
)
def test_scores_meet_auc_and_calibration_thresholds(
    spark, data_root, job, late, least_auc
):
    scored = scores_with_outcomes(spark, job, str(data_root / "sf0.1"), late)
    assert roc_auc(scored) >= least_auc
    assert 0.75 <= scored.score.mean() / scored.outcome.mean() <= 1.25


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_customer_in_audience_is_scored(spark, request, tables):
    scores_with_outcomes(
        spark, jobs.score_arrears_risk, request.getfixturevalue(tables), False
    )


def test_future_data_does_not_leak_into_scores(spark, sample_dir, tmp_path):
    full = RawTables(spark, sample_dir)
    truncated = RawTables(spark, str(tmp_path))
    for name, cutoff_filter in {
        "publico_layout9": "anomes < '202501'",
        "payments": "year(paid_at) < 2025",
        "web_events": "year(event_ts) < 2025",
        "credit_contracts": "true",
    }.items():
        full[name].where(cutoff_filter).write.parquet(truncated.location(name))
    full_scores, truncated_scores = (
        dict(
            collect_sorted_rows(
                jobs.score_cure_chance(spark, raw.folder).drop("anomes")
            )
        )
        for raw in (full, truncated)
    )
    assert full_scores == pytest.approx(truncated_scores)


def test_fit_recovers_group_rates_with_constant_and_null_features(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS x",
        "5 AS constant",
        "CAST(NULL AS DOUBLE) AS missing",
        "int(id div 2 % 10 < if(id % 2 = 1, 8, 1)) AS outcome",
    )
    model = fit_logistic(df, ["x", "constant", "missing"], "outcome")
    rates = dict(collect_sorted_rows(df.select("x", model.probability()).distinct()))
    assert rates == pytest.approx({0: 0.1, 1: 0.8}, abs=0.01)


def test_fit_on_single_class_predicts_smoothed_rate(spark):
    df = spark.range(8).withColumn("outcome", lit(0))
    model = fit_logistic(df, ["id"], "outcome")
    assert df.select(model.probability()).first()[0] == pytest.approx(0.1)
