"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages but the last preserve the input columns, regardless of their names. Every stage processes
texts without truncation, treats null text as empty, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import exact_dedup, mixing, packing, recipe, simhash
from halfstar.sources import versions
from halfstar.sources.scratch import discarded_afterwards, resolve_output_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, which is trained on the stored labels.

    Only the text is scored, so duplicate rows get the same result and ids may be null. A score
    equal to the threshold passes. Empty texts match no training example and are dropped unless the
    training set is empty.
    """
    return recipe.quality_classifier(spark, sf_dir).accepted(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest document, breaking ties by smallest id with nulls last. Empty and
    whitespace-only texts are all treated as equal, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_duplicates(docs, recipe.whitespace_insensitive_criteria())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster of similar SimHash values.

    Texts without words form a single cluster. If several rows share a retained id, only one is
    kept. All rows with a null id are kept.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, and shuffle the documents.

    Null is treated as a separate source. Texts without words are never sampled, and long texts are
    never truncated. Duplicate rows and rows with a null id each count as a separate document.
    """
    return mixing.mix_documents(docs, recipe.source_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents into 16-bit token ids and return one row per packed sequence.

    An empty text yields only the end-of-document token, and a long text spans multiple sequences.
    Each copy of a document, with or without an id, is packed independently. Sequences are numbered
    in random order.
    """
    return packing.sequences(
        packing.pack(recipe.tokenize_corpus(docs, recipe.TOKEN_ID_BYTES))
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's output is published as Parquet under ``output_dir`` and read back by the next
    stage. ``output_dir`` defaults to a new subdirectory of the shared checkpoint directory.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with discarded_afterwards(spark):
            docs = versions.publish_table(stage(spark, docs, sf_dir), output_root, name)
    return docs
