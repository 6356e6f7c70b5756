"""Production configuration shared by the standalone jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from halfstar.llm import exact_dedup, mixing, packing, quality, tokenizing
from halfstar.llm.columns import whole_text, remove_whitespace
from halfstar.sources.tables import table_path

FOLDS, HELD_OUT_FOLD = 4, 2
WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
# Number of bytes needed to store any token id from this tokenizer.
TOKEN_ID_BYTES = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as ``documents``, with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for documents whose labels are held out to evaluate the classifier."""
    return crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD


def quality_classifier(spark: SparkSession, data_dir: str) -> quality.QualityClassifier:
    """Fit the quality classifier on the stored documents, excluding held-out labels."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~held_out())
    return quality.fit(read_table(spark, data_dir, "documents"), train_labels_df)


def whitespace_insensitive_criteria() -> exact_dedup.DedupCriteria:
    """Return deduplication criteria that ignore whitespace.

    The longest duplicate is kept because it preserves the most formatting.
    """
    return exact_dedup.DedupCriteria(
        remove_whitespace(whole_text()), rank=-length(whole_text())
    )


def source_weights(documents_df: DataFrame) -> DataFrame:
    """Return the mixing weight of each source."""
    return mixing.cyclic_weights(documents_df, WEIGHT_CYCLE)


def tokenize_corpus(
    documents_df: DataFrame, id_bytes: int, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise the documents and split them into pieces ready for packing."""
    tokenizer_path = tokenizing.resolve_tokenizer_path(
        TOKENIZER_FILENAME, tokenizer_dir
    )
    return tokenizing.tokenize_documents(
        documents_df, tokenizer_path, EOS_TOKEN_ID, packing.WINDOW, id_bytes
    )
