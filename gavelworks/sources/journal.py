"""A small, versioned JSON document that persists state across runs."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from gavelworks.sources import files

_last_seen: dict[str, int] = {}


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON files, where the latest entry is the current state.

    Entries are never overwritten, so the previous entry remains current if a run is interrupted
    mid-write.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if there is none."""
        # Versions are contiguous, so an exponential search from the cached version avoids
        # listing a year's worth of entries.
        cached_version = _last_seen.get(self.folder, 0)
        start = 0 if cached_version and self._lacks(cached_version) else cached_version
        step = 1
        while not self._lacks(start + step):
            step *= 2
        lower_bound = start + step // 2
        version = (
            bisect_left(range(start + step), True, lo=lower_bound + 1, key=self._lacks)
            - 1
        )
        _last_seen[self.folder] = version
        return (
            json.loads(files.read_text(self.spark, self._path(version)))
            if version
            else {}
        )

    def record(self, after: dict[str, Any], **changes: Any) -> None:
        """Record the entry ``after`` with changes. Fails if another writer followed it first."""
        version = after.get("entry", 0) + 1
        text = json.dumps({**after, **changes, "entry": version})
        files.create_text_file(self.spark, self._path(version), text)

    def _lacks(self, version: int) -> bool:
        return not files.exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
