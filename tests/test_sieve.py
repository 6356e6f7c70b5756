"""Tests for Bloom filter pruning when the set of join keys is too large to broadcast."""

import pytest

from halfstar.operators.lookup import split_by_bloom_filter
from halfstar.plans import maintenance, maintenance_sql
from halfstar.session import BROADCAST_LIMIT_SETTING
from halfstar.sources.scratch import compute_table_stats
from tests.helpers import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "4000")
    df = spark.range(20_000).selectExpr("id AS a", "nullif(id % 7, 0) AS b")
    split_dfs = split_by_bloom_filter(df, compute_table_stats(df.where("a < 1000")))
    candidate_ids, unmatched_ids = (
        [row.a for row in split_df.collect()] for split_df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert min(unmatched_ids) >= 1_000 and len(candidate_ids) < 3_000


def test_upsert_with_bloom_filter_matches_sql_reference(spark, odd_dir):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "200")
    actual = maintenance.ratings_upsert(spark, odd_dir).toArrow()
    assert_tables_equal(actual, run_sql(odd_dir, maintenance_sql.RATINGS_UPSERT))
