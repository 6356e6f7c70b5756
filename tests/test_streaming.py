"""Tests for streaming jobs with out-of-order data, duplicates, restarts and replayed batches."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.models import additive
from halfstar.plans import ingestion, maintenance
from halfstar.plans.inputs import load_release_years, load_ratings_with_features
from halfstar.plans.inputs_sql import MESSAGES_CTE
from halfstar.sources import files
from halfstar.sources.parts import MAX_LAYERS, LayeredTable
from halfstar.sources.tables import usable_ratings
from halfstar.sources.versions import Version
from halfstar.streaming import (
    daily_ratings,
    error_monitor,
    latest_ratings,
    launch,
    line_ingest,
    live_effects,
    replay,
    replay_sql,
    request_outcomes,
    retraining,
)
from halfstar.streaming.inbox import Inbox
from tests.helpers import (
    assert_tables_equal,
    create_ratings_df,
    root_mean_square,
    run_sql,
    to_pandas,
    read_usable_ratings,
)
from tests.made_up import (
    SECONDS_PER_DAY,
    JULY_2024,
    utc_from_epoch,
    make_edge_case_tables,
    write_rows,
    write_tables,
)


def delete_last_commit(folder):
    """Delete the last checkpoint commit to force a replay, as if the job crashed after the sink write."""
    commits_dir = Path(folder, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


def run_with_replayed_batch(tmp_path, start_query):
    """Run a job over the shuffled feed in three micro-batches, replaying the second."""
    feed = make_edge_case_tables()["rating_feed"]
    random.Random(5).shuffle(feed)
    landing_zone = Inbox(f"{tmp_path}/inbox", 1)
    folder = f"{tmp_path}/stream"
    Path(landing_zone.folder).mkdir()
    write_rows(f"{landing_zone.folder}/a.parquet", "rating_feed", feed[:40])
    write_rows(f"{landing_zone.folder}/b.parquet", "rating_feed", feed[30:80])
    start_query(landing_zone, folder).awaitTermination()
    delete_last_commit(folder)
    write_rows(f"{landing_zone.folder}/c.parquet", "rating_feed", feed[70:] + feed[:10])
    start_query(landing_zone, folder).awaitTermination()
    return folder


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (latest_ratings, replay_sql.STREAM_LATEST_RATINGS),
        (daily_ratings, replay_sql.STREAM_DAILY_RATINGS),
    ],
    ids=["latest", "daily"],
)
@pytest.mark.parametrize("broadcast", [True, False])
def test_feed_tables_handle_out_of_order_and_duplicate_messages(
    request, spark, odd_dir, tmp_path, job, statement, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    folder = run_with_replayed_batch(
        tmp_path, lambda source, output_dir: job.start(spark, source, output_dir)
    )
    assert_tables_equal(job.read(spark, folder).toArrow(), run_sql(odd_dir, statement))
    assert not list(Path(folder, "_checkpoint").glob("state/*"))


def message(message_id, user=1, movie=8, day=0):
    return (
        message_id,
        user,
        movie,
        4.0,
        JULY_2024 + day * SECONDS_PER_DAY,
        utc_from_epoch(JULY_2024 + day * SECONDS_PER_DAY),
    )


def write_landing_file(landing_zone, name, messages):
    """Atomically write the messages to a Parquet file in the landing zone."""
    Path(landing_zone.folder).mkdir(exist_ok=True)
    staging_path = Path(landing_zone.folder, f".{name}")
    write_rows(staging_path, "rating_feed", messages)
    staging_path.rename(f"{landing_zone.folder}/{name}.parquet")


def test_deduplicates_late_redelivery_without_reading_other_days_or_manifests(
    spark, tmp_path, monkeypatch
):
    landing_zone = Inbox(f"{tmp_path}/inbox", interval="100 milliseconds")
    folder = f"{tmp_path}/stream"
    write_landing_file(
        landing_zone, "first", [message(1), message(2, day=500), message(3, day=1_000)]
    )
    query = daily_ratings.start(spark, landing_zone, folder)
    try:
        query.processAllAvailable()
        # Deliberately corrupt an unrelated day's partition so that reading its IDs would fail.
        (other_day_file,) = Path(folder).glob(
            f"*/seen_message_id/*={JULY_2024 // SECONDS_PER_DAY + 500}/*.parquet"
        )
        other_day_file.write_bytes(b"unreadable")
        with monkeypatch.context() as patch:
            patch.delattr(files, "read_text")
            patch.delattr(files, "names_descending")
            write_landing_file(
                landing_zone, "late", [message(1), message(4, day=1_000)] * 50
            )
            query.processAllAvailable()
    finally:
        query.stop()
    daily_df = daily_ratings.read(spark, folder).sort("utc_day").select("n", "n_users")
    assert daily_df.collect() == [(1, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize(
    ("job", "options", "statement"),
    [
        (latest_ratings, {"rows_per_range": 25}, replay_sql.STREAM_LATEST_RATINGS),
        (daily_ratings, {}, replay_sql.STREAM_DAILY_RATINGS),
    ],
    ids=["latest", "daily"],
)
def test_small_batch_scans_bounded_subset_of_history(
    spark, tmp_path, monkeypatch, job, options, statement
):
    original_scan = LayeredTable._scan
    scanned_row_counts = []

    def record_scan(*args):
        df = original_scan(*args)
        scanned_row_counts.append(
            [pq.read_metadata(path).num_rows for path in df.inputFiles()]
        )
        return df

    history = [
        message(n, user=n % 250, movie=n // 250, day=n // 25 * 14) for n in range(1_000)
    ]
    batches = [
        history,
        *([message(1_000 + n, day=900)] for n in range(14)),
        history[:1],
    ]
    landing_zone = Inbox(f"{tmp_path}/inbox", files_per_batch=1)
    folder = f"{tmp_path}/stream"
    for batch_id, messages in enumerate(batches):
        write_landing_file(landing_zone, batch_id, messages)
        os.utime(
            f"{landing_zone.folder}/{batch_id}.parquet", (JULY_2024 + batch_id,) * 2
        )
    with monkeypatch.context() as patch:
        patch.setattr(LayeredTable, "_scan", record_scan)
        job.start(spark, landing_zone, folder, **options).awaitTermination()

    assert (
        max(map(len, scanned_row_counts)) == MAX_LAYERS + 1
        and max(map(sum, scanned_row_counts)) < 80
    )
    data_dir = write_tables(
        tmp_path, rating_feed=[row for batch in batches for row in batch]
    )
    assert_tables_equal(job.read(spark, folder).toArrow(), run_sql(data_dir, statement))


@pytest.mark.parametrize("broadcast", [True, False])
def test_late_message_updates_outcome_regardless_of_arrival_order(
    request, spark, odd_dir, tmp_path, broadcast
):
    def make_rating_message(message_id, offset_seconds, user=5):
        return (
            message_id,
            user,
            8,
            message_id / 10,
            JULY_2024 + offset_seconds,
            utc_from_epoch(JULY_2024),
        )

    def process_and_read_outcomes(name, messages=(), requests=()):
        write_landing_file(feed_zone, name, messages)
        request_rows = [
            (*ids, JULY_2024 + offset_seconds) for *ids, offset_seconds in requests
        ]
        write_rows(
            f"{request_zone.folder}/{name}.parquet", "score_requests", request_rows
        )
        start_query(feed_zone, request_zone).awaitTermination()
        rows = request_outcomes.read(spark, folder).collect()
        assert all(
            row.pred_error == (row.rating and row.pred - row.rating) for row in rows
        )
        return sorted(
            (row.request_id, row.message_id, row.wait_seconds) for row in rows
        )

    start_query = launch.prepare_stream(
        spark, "request_outcomes", odd_dir, str(tmp_path)
    )
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    feed_zone = Inbox(f"{tmp_path}/feed")
    request_zone = Inbox(f"{tmp_path}/requests")
    folder = f"{tmp_path}/request_outcomes"
    unmatched_outcome = (2, None, None)
    Path(request_zone.folder).mkdir()

    first_batch = [
        make_rating_message(10, -1),
        make_rating_message(11, 400 * SECONDS_PER_DAY),
        make_rating_message(12, 7, user=6),
    ]
    actual = process_and_read_outcomes(
        "first", first_batch, [(1, 5, 8, 0), (2, None, 8, 0)]
    )
    assert actual == [(1, 11, 400 * SECONDS_PER_DAY), unmatched_outcome]
    delete_last_commit(folder)
    actual = process_and_read_outcomes(
        "second",
        [make_rating_message(21, 0), *first_batch],
        [(3, 6, 8, 0), (4, 5, 8, 1)],
    )
    assert actual == [
        (1, 21, 0),
        unmatched_outcome,
        (3, 12, 7),
        (4, 11, 400 * SECONDS_PER_DAY - 1),
    ]
    actual = process_and_read_outcomes(
        "third",
        [make_rating_message(20, 0), make_rating_message(30, 7, user=6)],
        [(1, 5, 8, 0)],
    )
    assert actual == [
        (1, 21, 0),
        unmatched_outcome,
        (3, 30, 7),
        (4, 11, 400 * SECONDS_PER_DAY - 1),
    ]


def test_messages_from_failed_batch_are_not_marked_as_seen(spark, tmp_path):
    landing_zone = Inbox(f"{tmp_path}/inbox")
    folder = f"{tmp_path}/stream"
    write_landing_file(landing_zone, "first", [message(1), message(2, user=2)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Version, "write")
        daily_ratings.start(spark, landing_zone, folder).awaitTermination()
    write_landing_file(landing_zone, "second", [message(2, user=2), message(3)])
    daily_ratings.start(spark, landing_zone, folder).awaitTermination()
    assert daily_ratings.read(spark, folder).select("n", "n_users").collect() == [
        (3, 2)
    ]


def test_live_effects_handle_out_of_order_and_duplicate_messages(
    spark, odd_dir, tmp_path
):
    ratings_df = usable_ratings(spark, odd_dir)
    folder = run_with_replayed_batch(
        tmp_path,
        lambda source, output_dir: live_effects.start(
            spark, source, ratings_df, output_dir
        ),
    )
    expected = run_sql(odd_dir, replay_sql.STREAM_MOVIE_EFFECTS)
    assert_tables_equal(live_effects.read(spark, folder).toArrow(), expected)


def test_error_monitor_logs_each_message_exactly_once(spark, odd_dir, tmp_path):
    model = additive.fit(load_ratings_with_features(spark, odd_dir))
    years = load_release_years(spark, odd_dir)
    folder = run_with_replayed_batch(
        tmp_path,
        lambda source, output_dir: error_monitor.start(
            spark, source, model, years, output_dir
        ),
    )
    expected = run_sql(odd_dir, replay_sql.STREAM_MODEL_ERROR)
    assert_tables_equal(error_monitor.read(spark, folder).toArrow(), expected)
    logged_ids = (
        error_monitor.read_predictions(spark, folder).select("message_id").toArrow()
    )
    assert_tables_equal(
        logged_ids,
        run_sql(odd_dir, f"WITH {MESSAGES_CTE} SELECT message_id FROM messages"),
    )


def test_lines_are_ingested_exactly_once_after_mid_batch_crash(
    spark, odd_dir, tmp_path
):
    landing_zone = Inbox(f"{tmp_path}/inbox", files_per_batch=1)
    folder = f"{tmp_path}/stream"
    Path(landing_zone.folder).mkdir()
    for name in "ab":
        # The malformed line is synthetic test data.
        Path(landing_zone.folder, name).write_text("1::8::4::0\n1::8::4::0\nbroken\n")
    years = load_release_years(spark, odd_dir)
    original_write_all = Version.write_all

    def write_and_crash(version, **tables):
        original_write_all(version, **tables)
        raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Version, "write_all", write_and_crash)
        line_ingest.start(spark, landing_zone, years, folder).awaitTermination()
    assert line_ingest.read(spark, folder).isEmpty()

    line_ingest.start(spark, landing_zone, years, folder).awaitTermination()
    assert (
        line_ingest.read(spark, folder).collect()
        == [(1, 8, 4.0, 0, 1, 1974, 1970, -4)] * 4
    )
    quarantined_rows = line_ingest.read_quarantine(spark, folder).collect()
    assert sorted((row.source_file[-1], row.reason) for row in quarantined_rows) == [
        ("a", "field_count"),
        ("b", "field_count"),
    ]


def test_backfill_is_idempotent(spark, odd_dir, tmp_path):
    replay.stream_ingest_lines(spark, odd_dir, str(tmp_path))
    rerun_df = replay.stream_ingest_lines(spark, odd_dir, str(tmp_path))
    assert_tables_equal(
        rerun_df.toArrow(), run_sql(odd_dir, replay_sql.STREAM_INGEST_LINES)
    )
    quarantine_df = line_ingest.read_quarantine(spark, f"{tmp_path}/line_ingest")
    assert rerun_df.count() + quarantine_df.count() == len(
        make_edge_case_tables()["rating_lines"]
    )


def test_backfill_resumes_after_partial_write(spark, odd_dir, tmp_path):
    sort_key, original_write = replay._LANDINGS["rating_lines"]

    def write_partial_and_interrupt(df, path):
        original_write(df.limit(3), path)
        Path(path, "_SUCCESS").unlink()
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setitem(
            replay._LANDINGS, "rating_lines", (sort_key, write_partial_and_interrupt)
        )
        replay.stream_ingest_lines(spark, odd_dir, str(tmp_path))
    resumed_df = replay.stream_ingest_lines(spark, odd_dir, str(tmp_path))
    assert_tables_equal(
        resumed_df.toArrow(), run_sql(odd_dir, replay_sql.STREAM_INGEST_LINES)
    )


@pytest.mark.parametrize("job", [replay.stream_ingest_lines, ingestion.ingest_archive])
def test_rejects_lines_with_byte_order_mark_regardless_of_file_boundaries(
    spark, tmp_path, job
):
    # The malformed lines are synthetic test data.
    lines = [(n, "\ufeff" * (n != 4) + f"{n}::8::4::0") for n in range(9)]
    actual_df = job(spark, write_tables(tmp_path, rating_lines=lines))
    assert [row.user_id for row in actual_df.collect()] == [4]


def test_refresh_between_restarts_does_not_change_monitored_model(
    spark, odd_dir, tmp_path
):
    feed = make_edge_case_tables()["rating_feed"]
    landing_zone = Inbox(f"{tmp_path}/inbox")
    for name, messages in (("first", feed[:50]), ("second", feed[50:])):
        write_landing_file(landing_zone, name, messages)
        launch.prepare_stream(spark, "error_monitor", odd_dir, str(tmp_path))(
            landing_zone
        ).awaitTermination()
        maintenance.bias_model_refresh(spark, odd_dir, str(tmp_path))
    daily_errors_df = error_monitor.read(spark, f"{tmp_path}/error_monitor")
    assert_tables_equal(
        daily_errors_df.toArrow(), run_sql(odd_dir, replay_sql.STREAM_MODEL_ERROR)
    )


def test_running_stream_updates_output_after_each_batch(spark, tmp_path):
    landing_zone = Inbox(f"{tmp_path}/inbox", interval="100 milliseconds")
    folder = f"{tmp_path}/stream"
    Path(landing_zone.folder).mkdir()
    feed = make_edge_case_tables()["rating_feed"]
    query = latest_ratings.start(spark, landing_zone, folder)
    try:
        for count in (5, 9):
            write_rows(tmp_path / "draft", "rating_feed", feed[:count])
            (tmp_path / "draft").rename(f"{landing_zone.folder}/{count}.parquet")
            query.processAllAvailable()
            assert (
                to_pandas(latest_ratings.read(spark, folder))["n_messages"].sum()
                == count
            )
    finally:
        query.stop()


def test_retrained_model_includes_all_messages(spark, medium_dir, tmp_path):
    vectors = to_pandas(
        replay.stream_factor_retraining(spark, medium_dir, str(tmp_path))
    )
    ratings_pdf = read_usable_ratings(medium_dir)
    feed_pdf = run_sql(
        medium_dir, f"WITH {MESSAGES_CTE} SELECT * FROM messages"
    ).to_pandas()
    factors_by_key = {
        f"{kind}_id": factors_pdf.set_index("id")
        for kind, factors_pdf in vectors.groupby("kind")
    }
    for key, factors_pdf in factors_by_key.items():
        feed_counts = feed_pdf[key].value_counts()
        assert (
            factors_pdf["n"].to_dict()
            == ratings_pdf[key].value_counts().add(feed_counts, fill_value=0).to_dict()
        )
        assert (
            factors_pdf.query("n_fresh > 0")["n_fresh"].to_dict()
            == feed_counts.to_dict()
        )
    for pdf in (ratings_pdf, feed_pdf):
        movie_factors, user_factors = (
            np.stack(pdf[key].map(factors_pdf["factors"]))
            for key, factors_pdf in factors_by_key.items()
        )
        rmse = root_mean_square(
            pdf["rating"] - (user_factors * movie_factors).sum(axis=1)
        )
        assert rmse < 0.8 * pdf["rating"].std()
    assert (
        len(list(tmp_path.glob("retraining/factor_model/v*"))) == 1 + replay.DELIVERIES
    )


COLD_START_MESSAGES = [
    message(1, user=901),
    message(2, user=5, movie=801),
    message(3, user=902, movie=802),
]


def read_rating_counts(spark, folder):
    vectors = (
        retraining.read(spark, folder).where("id IN (801, 802, 901, 902)").collect()
    )
    assert all(np.isfinite(row.factors).all() and any(row.factors) for row in vectors)
    return {row.id: (row.n, row.n_fresh) for row in vectors}


def test_retraining_handles_cold_start_and_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path
):
    landing_zone = Inbox(f"{tmp_path}/inbox", files_per_batch=1)
    folder = f"{tmp_path}/retraining"
    start_query = launch.prepare_stream(spark, "retraining", odd_dir, str(tmp_path))
    write_landing_file(landing_zone, "first", COLD_START_MESSAGES)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(retraining.FactorModel, "newcomers")
        start_query(landing_zone).awaitTermination()
    start_query(landing_zone).awaitTermination()
    assert read_rating_counts(spark, folder) == dict.fromkeys(
        [801, 802, 901, 902], (1, 1)
    )
    assert (
        retraining.load_current_model(spark, folder).n
        == len(read_usable_ratings(odd_dir)) + 3
    )

    vectors_before_replay = sorted(retraining.read(spark, folder).collect())
    delete_last_commit(folder)
    start_query(landing_zone).awaitTermination()
    assert sorted(retraining.read(spark, folder).collect()) == vectors_before_replay

    # Between retraining runs, new users and movies are folded in after every batch.
    query = start_query(Inbox(landing_zone.folder, interval="100 milliseconds"))
    try:
        write_landing_file(
            landing_zone,
            "second",
            [message(4, user=903, movie=803), message(5, user=901, movie=803)],
        )
        query.processAllAvailable()
        assert len(list(Path(folder).glob("factor_model/v*"))) == 2
        assert read_rating_counts(spark, folder)[901] == (2, 2)
        cold_start_df = create_ratings_df(spark, [(903, 803, 4.0, 0)])
        assert (
            3
            < retraining.load_current_model(spark, folder)
            .predict(cold_start_df)
            .first()
            .pred
            < 5
        )
    finally:
        query.stop()
    assert (
        retraining.load_current_model(spark, folder).n
        == len(read_usable_ratings(odd_dir)) + 5
    )


def test_retrains_on_pending_messages_after_external_stop(spark, odd_dir, tmp_path):
    landing_zone = Inbox(f"{tmp_path}/inbox", interval="100 milliseconds")
    folder = f"{tmp_path}/stream"
    ratings_df = usable_ratings(spark, odd_dir)
    write_landing_file(landing_zone, "first", COLD_START_MESSAGES)
    query = spark.streams.get(
        retraining.start(spark, landing_zone, ratings_df, folder).id
    )
    query.processAllAvailable()
    query.stop()
    retraining.retrain_on_pending_messages(ratings_df, folder)
    assert retraining.load_current_model(spark, folder).n == ratings_df.count() + 3
