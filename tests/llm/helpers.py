"""Helpers for building small test corpora and inspecting query plans. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from halfstar.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "  Two\twords\n",
    "no break em\u0085next\x1cfile\x00nul",
    "ÀÉÎ İstanbul Kelvin straße 😀 𝒳 é",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b blob block bucket chunk component_id content digest document fingerprint first group_size "
    "holder identity ids keep_id kept label length n node offset order owner path position "
    "rank row score shard size start stays taken target tile weight words _bucket _salt "
    "child draw form original part place"
).split()


def documents(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a repartitioned DataFrame with extra columns to expose column name collisions."""
    conflicting_columns = {name: lit("clash") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_literal_df(spark, rows, schema)
        .repartition(partitions)
        .withColumns(conflicting_columns)
    )


def prose(seed, n_words, vocabulary=5_000):
    """Generate seeded random text made of pronounceable pseudo-words."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfgklmnprstv" for v in "aeiou"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        syllables[n % 65] + syllables[n // 65 % 65] * (n > 65) for n in word_ids
    )


def read_table_rows(data_dir, table, *columns):
    """Read the given columns of a generated table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(column, df):
    """Count the shuffles in the physical plan whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))
