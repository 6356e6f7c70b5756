"""Helpers for comparing results and reading inputs without Spark."""

import importlib.util
import math

import duckdb
import numpy as np

from halfstar.cli import discover_jobs
from halfstar.plans.inputs_sql import USABLE_CTE
from halfstar.sources.literals import create_literal_df
from halfstar.sources.tables import SCHEMAS, table_path


def _find_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


# Reference SQL by job name, for jobs that have a query in their companion ``_sql`` module.
REFERENCE_SQL = {
    name: sql
    for name, job in discover_jobs().items()
    if (sql := _find_reference_sql(job))
}


def create_ratings_df(spark, rows):
    """Create a ratings DataFrame from (user, movie, rating, timestamp) tuples."""
    return create_literal_df(spark, rows, SCHEMAS["ratings"])


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_usable_ratings(data_dir):
    """Read the usable ratings in ``data_dir`` into a pandas DataFrame."""
    return run_sql(data_dir, f"WITH {USABLE_CTE} SELECT * FROM usable").to_pandas()


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def root_mean_square(values):
    """Return the root mean square of ``values``."""
    return math.sqrt(np.mean(np.square(values)))


def _to_sorted_rows(table):
    def sort_key(row):
        non_floats = [value for value in row if not isinstance(value, float)]
        rounded_floats = [
            round(value, 7) + 0.0 for value in row if isinstance(value, float)
        ]
        return repr((non_floats, rounded_floats))

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(found, wanted):
    if not (isinstance(found, float) and isinstance(wanted, float)):
        return found == wanted
    both_nan = math.isnan(found) and math.isnan(wanted)
    return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
