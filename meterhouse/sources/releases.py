"""A log of versioned JSON manifests, the latest of which defines the published state."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from meterhouse.errors import ConcurrentWriteError
from meterhouse.sources.files import Location


def new_build_id() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class ReleaseLog:
    """The release log under ``<root>/_releases``. Each release maps names to JSON values."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/_releases"
        names = Location(spark, self._folder).children()
        self._number = int(names[-1].removesuffix(".json")) - 1 if names else 0
        self.current: dict = {}
        self.refresh()

    def refresh(self) -> None:
        """Update ``current`` to the latest release."""
        while (next_file := self._file(self._number + 1)).exists():
            self.current, self._number = (
                json.loads(next_file.read_text()),
                self._number + 1,
            )

    def publish(self, changes: dict) -> None:
        """Commit a release atomically with one rename, so readers see all of the changes or none.

        Uses optimistic concurrency: if another job commits first, the changes are applied on top of
        its release, unless it changed the same names, which raises ``ConcurrentWriteError``.
        """
        base = self.current
        while True:
            self.refresh()
            if conflicts := [
                name for name in changes if self.current.get(name) != base.get(name)
            ]:
                raise ConcurrentWriteError(
                    f"another job changed {', '.join(conflicts)} meanwhile"
                )
            release = self.current | changes
            target = self._file(self._number + 1)
            temp_file = Location(self._spark, f"{self._folder}/_draft-{new_build_id()}")
            temp_file.write_text(json.dumps(release, indent=1))
            if temp_file.move_to(target):
                self.current, self._number = release, self._number + 1
                return

    def _file(self, version: int) -> Location:
        return Location(self._spark, f"{self._folder}/{version:010d}.json")
