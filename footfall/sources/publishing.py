"""Publish a result as plain files at a fixed path, fully replacing it on each run.

A run writes to a staging directory beside the result and renames it to ``_next`` once complete.
That rename is the commit point. The previous result is then archived in ``_superseded``, where it
is retained for its owner, and the new one is moved into place. A run that fails before the commit
point changes nothing; if it fails afterwards, the next run completes the swap.

Readers never see a mix of two results, but the path does not exist between the last two renames.
Requires atomic directory renames, as on HDFS and local disks, and a single writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from footfall.sources.files import SharedPath

# Marker file for a published directory. It contains the version name used to archive the directory.
_PUBLISHED_MARKER = "_PUBLISHED"


class Publication:
    """A result directory published at ``<output>/<name>``."""

    def __init__(self, spark: SparkSession, output: str, name: str):
        self._spark = spark
        self._output = output.rstrip("/")
        self._name = name
        self.path = f"{self._output}/{name}"
        self._next = f"{self._output}/_next-{name}"
        if SharedPath(spark, self.path).exists() and not self.exists():
            raise FileExistsError(
                f"{self.path} is not a result of this job, and is left alone"
            )
        if SharedPath(spark, self._next).exists():
            self._swap()

    def exists(self) -> bool:
        """Return whether a result has been published."""
        return SharedPath(self._spark, f"{self.path}/{_PUBLISHED_MARKER}").exists()

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a staging path to write to, and publish it if the block exits without an error."""
        version = (
            f"{self._name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        staging_path = f"{self._output}/_draft-{version}"
        try:
            yield staging_path
            SharedPath(self._spark, f"{staging_path}/{_PUBLISHED_MARKER}").publish_text(
                version
            )
            SharedPath(self._spark, staging_path).move_to(self._next)
        finally:
            SharedPath(self._spark, staging_path).delete()
        self._swap()

    def _swap(self) -> None:
        if self.exists():
            version = SharedPath(
                self._spark, f"{self.path}/{_PUBLISHED_MARKER}"
            ).read_text()
            SharedPath(self._spark, self.path).move_to(
                f"{self._output}/_superseded/{version}"
            )
        SharedPath(self._spark, self._next).move_to(self.path)


def list_superseded_results(spark: SparkSession, output: str) -> list[str]:
    """List the archived directories of results previously published in ``output``."""
    archive_dir = f"{output.rstrip('/')}/_superseded"
    return [
        f"{archive_dir}/{name}"
        for name in SharedPath(spark, f"{archive_dir}/*").matching_names()
    ]
