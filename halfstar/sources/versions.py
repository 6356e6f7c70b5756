"""Versioned outputs that are published atomically.

Each job run writes its Parquet tables to a new numbered directory, then commits by writing a
manifest. Readers use the highest version that has a manifest. A rerun therefore replaces the output
without duplicating it, a failed run changes nothing, and readers never see a partial model. Old
versions are never deleted here; retention is up to the directory's owner.

Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.session import map_concurrently
from halfstar.sources import files
from halfstar.sources.scratch import MaterializedTable, write_table

MANIFEST = "_manifest.json"
_VERSION_DIGITS = 8


@dataclass
class Version:
    """The tables written by one run, with metadata such as a model's penalty in ``notes``."""

    spark: SparkSession
    path: str
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The parent directory containing all versions."""
        return self.path.rpartition("/")[0]

    @property
    def number(self) -> int:
        """The version number. Every write attempt consumes one, even if it is never published."""
        return int(self.path[-_VERSION_DIGITS:])

    def earlier(self) -> Iterator[Version]:
        """Iterate over earlier published versions, newest first, without listing the directory."""
        paths = (
            _version_path(self.folder, number)
            for number in range(self.number - 1, 0, -1)
        )
        return _iter_published_versions(self.spark, paths)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        **stats: Column,
    ) -> MaterializedTable:
        """Write a DataFrame to this version and return the stored table."""
        table = write_table(df, self.table_path(name), partition_by, **stats)
        schema = table.frame.schema.jsonValue()
        self.tables[name] = {"rows": table.rows, "size": table.size, "schema": schema}
        return table

    def write_all(self, **tables: Callable[[], DataFrame]) -> None:
        """Compute and write several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]()), tables
        )

    def read(self, name: str) -> MaterializedTable:
        """Read a table from this version."""
        entry = self.tables[name]
        return MaterializedTable(
            self.read_numbered([self.number], name), entry["rows"], entry["size"]
        )

    def read_numbered(self, version_numbers: Iterable[int], name: str) -> DataFrame:
        """Read the table ``name`` across the given versions, using this version's schema."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = (self.table_path(name, number) for number in version_numbers)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def table_path(self, name: str, version_number: int | None = None) -> str:
        """Return a table's Parquet directory in the given version, defaulting to this one."""
        return f"{_version_path(self.folder, version_number or self.number)}/{name}"


def _version_path(folder: str, version_number: int) -> str:
    return f"{folder}/v{version_number:0{_VERSION_DIGITS}d}"


def _iter_published_versions(
    spark: SparkSession, paths: Iterable[str]
) -> Iterator[Version]:
    for path in paths:
        if files.exists(spark, f"{path}/{MANIFEST}"):
            yield Version(
                spark, path, **json.loads(files.read_text(spark, f"{path}/{MANIFEST}"))
            )


def _list_version_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List version directory names, including unpublished ones, newest first."""
    return files.names_descending(spark, f"{folder}/v" + "[0-9]" * _VERSION_DIGITS)


def iter_version_history(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Iterate over published versions, newest first, loading each manifest lazily."""
    return _iter_published_versions(
        spark, (f"{folder}/{name}" for name in _list_version_names(spark, folder))
    )


def latest(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest published version, or None if nothing has been published."""
    return next(iter_version_history(spark, folder), None)


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version, raising ``FileNotFoundError`` if there is none."""
    version = latest(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}.")
    return version


@contextmanager
def publish(
    spark: SparkSession, folder: str, newest: Version | None = None, **notes: Any
) -> Iterator[Version]:
    """Open the next version for writing, and publish it if the context exits without an error.

    Pass the ``newest`` version, if known, to avoid listing the directory.
    """
    last_number = (
        newest.number
        if newest
        else int(next(_list_version_names(spark, folder), "v0").removeprefix("v"))
    )
    paths = (
        _version_path(folder, number) for number in itertools.count(last_number + 1)
    )
    version = Version(
        spark, next(path for path in paths if not files.exists(spark, path)), notes
    )
    files.create_dir(spark, version.path)
    yield version
    manifest = json.dumps({"notes": version.notes, "tables": version.tables}, indent=1)
    files.write_text(spark, f"{version.path}/{MANIFEST}", manifest)


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Publish a single table under ``output_dir/name`` and return the stored copy."""
    with publish(df.sparkSession, f"{output_dir}/{name}") as version:
        return version.write(name, df).frame


def read_across_versions(versions: Sequence[Version], name: str) -> DataFrame:
    """Read the table ``name`` from all the given versions in a single scan."""
    return versions[0].read_numbered((version.number for version in versions), name)
