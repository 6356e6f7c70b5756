"""Tests for the nine-model comparison, the resumable analysis and the downstream report."""

import numpy as np
import pytest
from halfstar.plans import (
    analysis,
    ingestion_sql,
    inputs,
    report,
    selection,
    splits,
    splits_sql,
    validation,
    validation_sql,
)
from halfstar.plans.training_profile_sql import EXPLORE_TRAINING_SET
from halfstar.sources import versions
from tests import by_hand
from tests.helpers import assert_tables_equal, root_mean_square, run_sql, to_pandas
from tests.made_up import write_tables


def assert_ranks_the_nine_models(ranking, data_dir):
    ranking = ranking.sort_values("step")
    metric_cols = ["n", "n_missing", "rmse_scored"]
    bias_models = (
        run_sql(data_dir, validation_sql.BIAS_LADDER).to_pandas().sort_values("step")
    )
    tuned = run_sql(data_dir, validation_sql.MODEL_REGULARIZED).to_pandas()
    assert ranking[metric_cols][:7].to_numpy() == pytest.approx(
        bias_models[metric_cols].to_numpy()
    )
    assert ranking[metric_cols][7:8].to_numpy() == pytest.approx(
        tuned[metric_cols].to_numpy()
    )
    assert ranking["exact_rmse"].isna().tolist() == [False] * 8 + [True]
    assert ranking["n_missing"].iloc[8] == 0
    assert sorted(ranking["place"]) == ranking["step"].tolist() == list(range(1, 10))
    assert ranking.sort_values("place")["rmse_scored"].is_monotonic_decreasing
    return tuned.iloc[0]


@pytest.fixture(scope="module")
def ingested_dir(odd_dir, tmp_path_factory):
    """Write the valid lines of the edge-case archive as ratings and movies tables."""
    ingested = run_sql(odd_dir, ingestion_sql.INGEST_ARCHIVE)
    rows = [tuple(row.values()) for row in ingested.to_pylist()]
    ratings = [row[:4] for row in rows]
    movies = {(row[1], *row[4:]) for row in rows}
    return write_tables(
        tmp_path_factory.mktemp("ingested"), ratings=ratings, movies=movies
    )


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory):
    """Return the output directory and ranking of an analysis rerun after a tuning failure."""
    output = tmp_path_factory.mktemp("analysis")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(analysis.tuning, "penalty_curve", lambda *args: 1 / 0)
        analysis.full_analysis_run(spark, odd_dir, str(output))
    return output, to_pandas(analysis.full_analysis_run(spark, odd_dir, str(output)))


def test_resumed_analysis_reruns_only_failed_stage(resumed):
    attempts = {
        stage.name: len(list(stage.iterdir())) for stage in resumed[0].iterdir()
    }
    assert attempts.pop("tuning") == 2
    assert set(attempts.values()) == {1}


def test_analysis_of_text_files_matches_analysis_of_tables(
    spark, resumed, ingested_dir
):
    output, ranking = resumed
    tuned = assert_ranks_the_nine_models(ranking, ingested_dir)
    assert ranking.set_index("step")["lam"].dropna().to_dict() == {8: tuned["lam"]}
    assert set(ranking["n_train"]) == {tuned["n_train"]}
    stats_df = (
        versions.get_current_version(spark, f"{output}/profile").read("figures").frame
    )
    assert_tables_equal(stats_df.toArrow(), run_sql(ingested_dir, EXPLORE_TRAINING_SET))


def test_report_reuses_fitted_models_and_lists_readable_tables(spark, odd_dir, resumed):
    output, _ = resumed
    before = set(output.glob("*/v*"))
    contents = report.analysis_report_tables(spark, odd_dir, str(output)).collect()
    assert {path.parent.name for path in set(output.glob("*/v*")) - before} == {
        "report"
    }
    assert len(contents) == len(report.CONTENTS)
    for entry in contents:
        assert (
            spark.read.parquet(f"{output}/{entry.folder}").count() == entry.n_rows > 0
        )


def test_model_jobs_use_stored_split_without_reading_source_ratings(
    spark, odd_dir, tmp_path, monkeypatch
):
    output = str(tmp_path)
    splits.prepare_modelling_tables(spark, odd_dir, output)
    monkeypatch.delattr(inputs, "usable_ratings")
    predictions = validation.prediction_output(spark, odd_dir, output)
    assert_tables_equal(
        predictions.toArrow(), run_sql(odd_dir, validation_sql.PREDICTION_OUTPUT)
    )
    tuning_df = splits.tuning_split(spark, odd_dir, output)
    assert_tables_equal(tuning_df.toArrow(), run_sql(odd_dir, splits_sql.TUNING_SPLIT))

    additive, factors = (
        selection.publish_best_model(spark, odd_dir, output).sort("model").collect()
    )
    reference = by_hand.ReferenceJobs(odd_dir)
    key_counts = reference.train[by_hand.EFFECT_KEYS].nunique(dropna=False)
    rmse = root_mean_square(reference.based.query("not learn")["residual"])
    split_sizes = len(reference.train), len(reference.validation)
    assert additive[1:6] == pytest.approx(
        (*split_sizes, 1 + key_counts.sum(), rmse, rmse)
    )
    assert (*factors[1:4], factors.exact_rmse) == (
        *split_sizes,
        10 * key_counts[:2].sum(),
        None,
    )
    best, runner_up = sorted([additive, factors], key=lambda row: row.rmse)
    assert best.published and not runner_up.published
    validation_df = inputs.load_holdout_with_features(spark, odd_dir, output).validation
    scored = to_pandas(selection.best_model(spark, output).score(validation_df))
    assert root_mean_square(scored["pred"] - scored["rating"]) == pytest.approx(
        best.rmse
    )
