"""Read and parse the raw archive: a directory of headerless '::'-delimited ratings and movies.

``ratings.dat`` and ``movies.dat`` may each be a single file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.scale import MAX_RATING
from halfstar.functions.text import (
    ID_PATTERN,
    RATING_LINE_PATTERN,
    SEPARATOR,
    is_full_match,
    strip_carriage_return,
)
from halfstar.sources.tables import RATING_COLUMNS

RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"
VALID_STATUS = "ok"

_BYTE_ORDER_MARK = "\ufeff"
_RATING_TYPES = ("bigint", "bigint", "double", "bigint")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text into ``raw_line``, with ``source_file`` and ``split_start`` metadata columns.

    Line feed is the only line separator, so a stray carriage return cannot split a record.
    """
    lines = reader.schema("raw_line string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        "raw_line",
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write ``raw_line`` as text files that round-trip through :func:`read_lines`.

    Readers strip one byte-order mark (BOM) from the start of a file, so an extra BOM is prepended
    when a file's first line already starts with one.
    """
    is_first_row = monotonically_increasing_id() == spark_partition_id() * lit(1 << 33)
    flagged_df = lines.withColumn("opens_file", is_first_row)
    needs_bom = col("opens_file") & col("raw_line").startswith(_BYTE_ORDER_MARK)
    escaped_df = flagged_df.select(
        concat(when(needs_bom, _BYTE_ORDER_MARK).otherwise(""), "raw_line")
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(path)


def read_rating_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings file and parse every line with :func:`parse_rating_lines`."""
    return parse_rating_lines(read_lines(spark.read, path))


def read_movie_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue file and parse every line with :func:`parse_movie_lines`.

    ``line_no`` is a struct here, not a number. It sorts by file name, then by position in the file.
    """
    position = struct(
        "source_file", "split_start", monotonically_increasing_id().alias("row")
    )
    return parse_movie_lines(
        read_lines(spark.read, path).withColumn("line_no", position)
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding the four typed rating columns and a validation ``status``.

    The status is the first match among 'field_count' (not four fields), 'bad_value' (a field is
    not a plain unsigned number, or is too long), 'off_scale' and 'ok'. The typed columns are null
    unless it is 'ok'. Malformed lines never raise an error.
    """
    # split() compiles a regex per row, so it is only applied to the few malformed lines. The
    # casts ignore the spaces and the carriage return that a well-formed line may have.
    line = col("raw_line")
    fields = {
        name: substring_index(
            substring_index(line, SEPARATOR, i), SEPARATOR, -1
        ).try_cast(dtype)
        for i, (name, dtype) in enumerate(zip(RATING_COLUMNS, _RATING_TYPES), 1)
    }
    range_status = when(fields["rating"] > MAX_RATING, "off_scale").otherwise(
        VALID_STATUS
    )
    status = (
        when(is_full_match(line, RATING_LINE_PATTERN), range_status)
        .when(size(split(line, SEPARATOR)) != len(RATING_COLUMNS), "field_count")
        .otherwise("bad_value")
    )
    typed_columns = {name: when(_is_valid(), value) for name, value in fields.items()}
    return lines.withColumn("status", _prevent_filter_pushdown(status)).withColumns(
        typed_columns
    )


def _prevent_filter_pushdown(column: Column) -> Column:
    """Block predicate pushdown on ``column``, which would otherwise parse each line twice."""
    return explode(array(column))


def _is_valid() -> Column:
    return col("status") == VALID_STATUS


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line``, adding the ``movie_id``, ``title`` and ``genres`` columns.

    Each line is split on its first two separators. The ID is null unless it is a plain number.
    Title and genres are kept verbatim and default to empty strings when missing.
    """
    fields = split(strip_carriage_return(col("raw_line")), SEPARATOR, 3)
    movie_id = get(fields, 0)
    return lines.withColumns(
        {
            "movie_id": when(
                is_full_match(movie_id, ID_PATTERN), movie_id.try_cast("bigint")
            ),
            "title": coalesce(get(fields, 1), lit("")),
            "genres": coalesce(get(fields, 2), lit("")),
        }
    )


def select_valid_ratings(parsed_df: DataFrame) -> DataFrame:
    """Return the ratings from valid lines. Duplicate lines are kept as separate ratings."""
    return parsed_df.where(_is_valid()).select(*RATING_COLUMNS)


def select_invalid_rating_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid rating lines with their source file and rejection reason."""
    reason = col("status").alias("reason")
    return parsed_df.where(~_is_valid()).select("source_file", "raw_line", reason)


def catalogue(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate by movie, keeping the last line because corrections are appended to the file."""
    latest_record = max_by(struct("title", "genres"), "line_no").alias("last")
    valid_df = parsed_df.where(col("movie_id").isNotNull())
    return valid_df.groupBy("movie_id").agg(latest_record).select("movie_id", "last.*")


def select_invalid_movie_lines(parsed_df: DataFrame) -> DataFrame:
    """Return catalogue lines that lack a valid ID, with their source file and rejection reason."""
    reason = lit("bad_movie_id").alias("reason")
    return parsed_df.where(col("movie_id").isNull()).select(
        "source_file", "raw_line", reason
    )
