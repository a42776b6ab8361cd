"""Export settings for both feeds, parsed from a single JSON object."""

from __future__ import annotations

import json
import posixpath
from dataclasses import dataclass, fields, replace

from gavelworks.plans.exports.feeds import EVENTS, PEOPLE, Feed


@dataclass(frozen=True)
class ExportSettings:
    """Staging, target and retry settings. ``dataset`` is the directory containing both tables."""

    staging_dir: str = "staging"
    dataset: str = "analytics"
    event_table: str = "events"
    people_table: str = "people"
    event_schema: str = EVENTS.schema_file
    people_schema: str = PEOPLE.schema_file
    retries: int = 1
    retry_delay_seconds: float = 180

    def __post_init__(self) -> None:
        if self.event_table == self.people_table:
            raise ValueError("each feed needs a table of its own")

    @classmethod
    def from_json(cls, text: str, base_dir: str) -> ExportSettings:
        """Parse settings, rejecting unknown keys. Relative directories resolve under ``base_dir``."""
        overrides = json.loads(text)
        if not isinstance(overrides, dict):
            raise ValueError("the settings must be a JSON object")
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        settings = cls(**overrides)
        return replace(
            settings,
            staging_dir=_resolve_path(settings.staging_dir, base_dir),
            dataset=_resolve_path(settings.dataset, base_dir),
        )

    def targets(self) -> dict[Feed, str]:
        """Map each feed, with its configured schema file, to its target table path."""
        return {
            replace(
                EVENTS, schema_file=self.event_schema
            ): f"{self.dataset}/{self.event_table}",
            replace(
                PEOPLE, schema_file=self.people_schema
            ): f"{self.dataset}/{self.people_table}",
        }


def _resolve_path(path: str, base_dir: str) -> str:
    return path if ":/" in path else posixpath.join(base_dir, path)
