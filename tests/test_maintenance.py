"""Tests for jobs that write tables: persisted output and idempotency."""

from collections import Counter

from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import with_time_features
from halfstar.plans import audits, ingestion, maintenance, maintenance_sql
from halfstar.plans.inputs import load_release_years, load_ratings_with_features
from halfstar.sources import monthly_table, versions
from halfstar.sources.tables import read_valid_messages
from tests.helpers import assert_tables_equal, run_sql
from tests.made_up import write_rows, write_tables


def stored(spark, folder, table_name):
    return versions.get_current_version(spark, str(folder)).read(table_name).frame


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    # The corrupt lines are synthetic test data.
    lines = b"1::7::4::10\r\n\n1::7\r::4::10\n2::8::6::10\n3::9::0::0"
    (tmp_path / "ratings.dat").write_bytes(lines)
    (tmp_path / "movies.dat").mkdir()
    (tmp_path / "movies.dat" / "a").write_text(
        "7::Draft::\n" * 2_000 + "id::title::genres\n"
    )
    (tmp_path / "movies.dat" / "b").write_text(
        "7::Typo (1909)::\n7::Final (1990)::Drama\n"
    )
    for _ in range(2):
        ingestion.ingest(spark, str(tmp_path), f"{tmp_path}/out")

    ratings = stored(spark, tmp_path / "out/ingested", "ratings").collect()
    assert sorted(ratings) == [
        (1, 7, 4.0, 10, "Final (1990)", "Drama"),
        (3, 9, 0.0, 0, None, None),
    ]
    quarantine = stored(spark, tmp_path / "out/ingested", "quarantine").drop(
        "source_file"
    )
    assert sorted(quarantine.collect()) == [
        ("", "field_count"),
        ("1::7\r::4::10", "bad_value"),
        ("2::8::6::10", "off_scale"),
        ("id::title::genres", "bad_movie_id"),
    ]


def test_audit_stores_each_failing_row_with_failed_checks(spark, tmp_path):
    ratings = [(1, 1, 3.0, 0)] * 3 + [(1, 1, 2.0, 5), (2, 1, 3.0, 0), (None, 2, 9.0, 0)]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=[(1, "Old (1960)", "")])
    audits.rating_quality_audit(spark, data_dir, data_dir)
    failing_df = stored(spark, tmp_path / "failing_ratings", "failing_ratings").sort(
        "rating"
    )
    assert failing_df.collect() == [
        (1, 1, 2.0, 5, 1, ["repeated_pair"]),
        (1, 1, 3.0, 0, 2, ["exact_copy", "repeated_pair"]),
        (None, 2, 9.0, 0, 1, ["null_user", "off_scale", "unknown_movie"]),
    ]


def test_ratings_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        maintenance.ratings_upsert(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_tables_equal(
        first.drop("outcome").toArrow(), second.drop("outcome").toArrow()
    )
    assert second.where("outcome = 'inserted'").isEmpty()

    quarantine = stored(spark, tmp_path / "current_ratings", "quarantine").collect()
    assert len({row.message_id for row in quarantine}) == len(quarantine) == 10
    assert (
        Counter(check for row in quarantine for check in row.failed_checks)["off_scale"]
        == 4
    )


def test_append_writes_only_affected_partitions_without_duplicates(
    spark, odd_dir, tmp_path
):
    def snapshot_files():
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}

    path = f"{tmp_path}/modelling_by_month"
    monthly_table.create(load_ratings_with_features(spark, odd_dir), path)
    files_before = snapshot_files()
    partial_feed = read_valid_messages(spark, odd_dir).where("message_id % 2 = 0")
    monthly_table.append(
        with_time_features(partial_feed, load_release_years(spark, odd_dir)), path
    )

    maintenance.modelling_table_append(spark, odd_dir, str(tmp_path))
    files_after = snapshot_files()
    assert files_before < files_after
    affected_partitions = {
        path.parent.parent.name for path, _ in files_after - files_before
    }
    assert affected_partitions == {
        "year_rating=1999",
        "year_rating=2024",
        "year_rating=2025",
    }

    rerun_df = maintenance.modelling_table_append(spark, odd_dir, str(tmp_path))
    assert snapshot_files() == files_after
    manifest = versions.get_current_version(spark, path)
    assert all(
        table.rows == table.frame.count()
        for table in map(manifest.read, manifest.tables)
    )
    assert_tables_equal(
        rerun_df.toArrow(), run_sql(odd_dir, maintenance_sql.MODELLING_TABLE_APPEND)
    )


def test_refresh_stores_complete_old_and_new_models(spark, odd_dir, tmp_path):
    mu_change = maintenance.bias_model_refresh(spark, odd_dir, str(tmp_path)).where(
        "effect = 'mu'"
    )
    new, old = map(
        AdditiveModel.load,
        versions.iter_version_history(spark, f"{tmp_path}/additive_model"),
    )
    assert mu_change.first()[2:] == (old.n, new.n, old.mu, new.mu)
    for model in (old, new):
        totals = dict(model.effect_rows().groupBy("effect").sum("n").collect())
        assert set(totals.values()) == {model.n}


def test_refresh_rerun_returns_same_result_without_publishing(spark, odd_dir, tmp_path):
    maintenance.bias_model_refresh(spark, odd_dir, str(tmp_path))
    rerun_df = maintenance.bias_model_refresh(spark, odd_dir, str(tmp_path))
    assert_tables_equal(
        rerun_df.toArrow(), run_sql(odd_dir, maintenance_sql.BIAS_MODEL_REFRESH)
    )
    assert len(list(tmp_path.glob("additive_model/v*"))) == 2


def test_catalogue_upsert_preserves_earlier_changes(spark, tmp_path):
    def run_upsert():
        changes = maintenance.catalogue_upsert(spark, str(tmp_path), f"{tmp_path}/out")
        return sorted(changes.select("movie_id", "title", "outcome").collect())

    movies = [(1, "One", ""), (2, "Two", "")]
    write_tables(
        tmp_path, movies=movies, movie_lines=[(1, "1::First"), (2, "3::Third")]
    )
    run_upsert()
    write_tables(tmp_path, movies=movies, movie_lines=[(1, "2::Second")])
    expected = [
        (1, "First", "untouched"),
        (2, "Second", "updated"),
        (3, "Third", "untouched"),
    ]
    assert run_upsert() == expected
    assert run_upsert() == expected


def test_catalogue_upsert_rerun_recounts_affected_ratings(spark, tmp_path):
    write_tables(
        tmp_path, movies=[(1, "One (1990)", "")], movie_lines=[(1, "1::One (1991)")]
    )
    for count in (2, 7):
        write_rows(tmp_path / "ratings.parquet", "ratings", [(5, 1, 4.0, 0)] * count)
        changes = maintenance.catalogue_upsert(spark, str(tmp_path), f"{tmp_path}/out")
        assert changes.select("outcome", "n_affected").collect() == [("updated", count)]
