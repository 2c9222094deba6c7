"""Atomic replacement of stored outputs using versioned directories.

Each output is written to a new version directory and becomes current once its commit marker is
written. An interrupted run therefore leaves the previous version current and readable.
"""

import logging
import re
from collections.abc import Container, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from hearthmark.sources.storage import ManagedFolder, StoragePath, new_scratch_dir

logger = logging.getLogger(__name__)

OUTPUT_DIR_SETTING = "spark.hearthmark.outputDir"

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)-[0-9a-f]+")


class Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedFolder:
    """Manages the numbered versions of a single output."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._published_here: dict[int, ManagedFolder] = {}

    @contextmanager
    def publishing(self, kind: str) -> Iterator[str]:
        """Yield an empty directory and commit it as the current version if the block succeeds."""
        number = 1 + max((version.number for version in self._started()), default=0)
        version_dir = ManagedFolder(self._spark, self._root, f"{number:06d}-{kind}")
        yield version_dir.path
        StoragePath(self._spark, f"{version_dir.path}/{_PUBLISHED_MARKER}").write_bytes(
            b""
        )
        self._published_here[number] = version_dir

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in sorted(self._started(), reverse=True):
            if StoragePath(self._spark, f"{version.path}/{_PUBLISHED_MARKER}").exists():
                yield version

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.newest_first():
            return version.path
        raise FileNotFoundError(f"nothing has been published in {self._root}")

    def discard_own_versions(self, keep: int, needed: Container[str] = ()) -> None:
        """Delete versions this instance committed, except the latest `keep` and any in `needed`."""
        for number in sorted(self._published_here)[:-keep]:
            if self._published_here[number].path not in needed:
                self._published_here.pop(number).remove()

    def _started(self) -> list[Version]:
        names = StoragePath(self._spark, self._root).child_names()
        return [
            Version(int(match[1]), match[2], f"{self._root}/{match[0]}")
            for match in map(_VERSION_NAME_PATTERN.fullmatch, names)
            if match
        ]


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, falling back to the session config and then a new scratch directory."""
    output_dir = output_dir or spark.conf.get(OUTPUT_DIR_SETTING, None)
    if not output_dir:
        output_dir = new_scratch_dir(spark)
        logger.warning(
            "no output_dir or %s given; writing to %s", OUTPUT_DIR_SETTING, output_dir
        )
    return output_dir


def job_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return the base directory for a job's files."""
    return f"{resolve_output_dir(spark, output_dir)}/{job}"


def job_output(
    spark: SparkSession, output_dir: str | None, job: str
) -> AbstractContextManager[str]:
    """Open a directory for one run's outputs, which atomically supersede those of earlier runs."""
    return VersionedFolder(spark, job_folder(spark, output_dir, job)).publishing("run")


def current_output(spark: SparkSession, output_dir: str, job: str) -> str:
    """Return the output directory of the job's latest successful run."""
    return VersionedFolder(spark, job_folder(spark, output_dir, job)).current()
