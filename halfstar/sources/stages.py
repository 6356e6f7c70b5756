"""Resumable pipeline stages that are skipped when their inputs are unchanged."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from halfstar.sources import files, versions
from halfstar.sources.versions import Version

logger = logging.getLogger(__name__)


class StageRunner:
    """Run pipeline stages, publishing each stage's tables under ``<output_dir>/<name>``.

    ``settings`` are JSON-serializable values that are treated as part of the inputs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        *input_paths: str,
        **settings: object,
    ) -> None:
        self._spark = spark
        self._output_dir = output_dir
        self._inputs = {"files": files.fingerprint(spark, *input_paths), **settings}

    def run(self, name: str, stage_fn: Callable[[Version], object]) -> Version:
        """Run ``stage_fn`` to write a new version, unless the latest one has the same inputs."""
        stage_dir = f"{self._output_dir}/{name}"
        latest_version = versions.latest(self._spark, stage_dir)
        if latest_version and latest_version.notes.get("inputs") == self._inputs:
            logger.info("Stage %s is already done: %s", name, latest_version.path)
            return latest_version
        with versions.publish(self._spark, stage_dir, inputs=self._inputs) as version:
            stage_fn(version)
        logger.info("Stage %s is done: %s", name, version.path)
        return version
