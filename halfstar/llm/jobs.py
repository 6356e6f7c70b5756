"""Jobs that run each corpus operator on a full stored table and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    concat_ws,
    expr,
    inline,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from halfstar.llm import (
    embedding_dedup,
    exact_dedup,
    importance,
    infilling,
    licenses,
    main_text,
    mixing,
    neighbours,
    packing,
    quality,
    recipe,
    secret_ledger,
    secret_rules,
    simhash,
    substrings,
    tokenizing,
)
from halfstar.llm.recipe import read_table

QUERY_EVERY = 20


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license mentions in each document and report the positions of base phrase matches."""
    scanned = licenses.scan(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", expr("filter(detections, one -> one.base)")
    ).selectExpr(
        "doc_id",
        "n_words",
        "cast(size(base) AS long) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first, and hash the remaining text."""
    cleaned = substrings.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect passwords, keys and tokens in each document, recording scans in ``secret_ledger``."""
    ledger_path = output_dir and f"{output_dir}/secret_ledger"
    scanned = secret_ledger.scan(
        read_table(spark, data_dir, "documents"), ledger=ledger_path
    )
    kinds = [rule.kind for rule in secret_rules.BASE_RULES]

    def filter_findings(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_findings(*kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by their target weights and report where each document's spans are assigned.

    ``places`` lists the document's spans as ``shard:position:first_word:words``.
    """
    documents = read_table(spark, data_dir, "documents")
    usage = mixing.build_mixture(documents, recipe.source_weights(documents)).usage()
    spans = "transform(places, p -> concat_ws(':', p.shard, p.position, p.first_word, p.words))"
    return usage.withColumn("places", array_join(expr(spans), ","))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    return main_text.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the 25% held out from training."""
    classifier = recipe.quality_classifier(spark, data_dir)
    return classifier.scores(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        (col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and list each chunk with its checksum.

    Chunks are read back from the packed sequences, each of which has ``padded_length`` token ids.
    """
    documents = read_table(spark, data_dir, "documents")
    id_bytes = recipe.TOKEN_ID_BYTES
    packed = packing.pack(recipe.tokenize_corpus(documents, id_bytes, tokenizer_dir))
    sequences = packing.sequences(packed, listed=("doc_tokens", "offset"))
    fields = arrays_zip("doc_ids", "starts", "lengths", "doc_tokens", "offset")
    chunks = sequences.select(
        inline(fields).alias("doc_id", "start", "length", "doc_tokens", "offset"),
        "sequence_id",
        "ids",
    )
    token_ids = expr(
        f"substring(ids, int(offset * {id_bytes}) + 1, int(length * {id_bytes}))"
    )
    return chunks.select(
        *("doc_id", "start", "length"),
        tokenizing.token_checksum(token_ids, id_bytes).alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
        expr(f"length(ids) DIV {id_bytes} AS padded_length"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_EVERY == 0)
    return neighbours.build_index(embeddings).search(queries)


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, ignoring whitespace, and flag the one to keep."""
    return exact_dedup.duplicate_groups(
        read_table(spark, data_dir, "documents"),
        recipe.whitespace_insensitive_criteria(),
        text_sha256=lambda content: sha2(content, 256),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings linked by cosine similarity >= 0.93 and flag the one to keep."""
    return embedding_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle and hash the transformed and restored texts."""
    transformed = infilling.transform(read_table(spark, data_dir, "documents"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2("original", 256),
    }
    return infilling.restore(transformed).withColumns(digests).drop("text", "original")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to the benchmark texts and sample 10% of them."""
    documents, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance.resample(documents, target)
