"""The schema registry export: every registered version of every subject.

A subject is ``<topic>-value``.  Message frames carry a registry-wide schema id;
the highest version of a subject types both decoded input and encoded alerts.
The export is a lookup table of fixed size, so jobs pin it once at start-up and ship the schemas to tasks as constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_SCHEMA = '"string"'


def subject_for(topic: str | Column) -> str | Column:
    """Registry subject of a topic's message values."""
    if isinstance(topic, Column):
        return F.concat(topic, F.lit("-value"))
    return f"{topic}-value"


def latest_schema(schema_versions: DataFrame) -> DataFrame:
    """The highest version of each subject (versions may have gaps), all columns as stored."""
    best = F.max_by(F.struct("version", "schema_id", "schema"), "version").alias("b")
    return schema_versions.groupBy("subject").agg(best).select(
        "subject", "b.version", "b.schema_id", "b.schema")


@dataclass(frozen=True)
class Registry:
    """Schemas pinned at job start: by writer id and latest per subject."""

    by_id: dict[int, tuple[str, int, str]] = field(default_factory=dict)
    latest: dict[str, tuple[int, int, str]] = field(default_factory=dict)

    def writer_schemas(self) -> dict[int, str]:
        return {i: s for i, (_, _, s) in self.by_id.items()}

    def reader_schema(self, topic: str) -> str | None:
        hit = self.latest.get(subject_for(topic))
        return hit[2] if hit else None

    def latest_id(self, subject: str) -> int:
        return self.latest[subject][1]


def load_registry(schema_versions: DataFrame) -> Registry:
    """Pin the registry on the driver; it holds schemas, not data, and does not grow with the messages."""
    rows = schema_versions.select("subject", "version", "schema_id", "schema").collect()
    by_id: dict[int, tuple[str, int, str]] = {}
    latest: dict[str, tuple[int, int, str]] = {}
    for r in rows:
        by_id[int(r.schema_id)] = (r.subject, int(r.version), r.schema)
        cur = latest.get(r.subject)
        if cur is None or int(r.version) > cur[0]:
            latest[r.subject] = (int(r.version), int(r.schema_id), r.schema)
    return Registry(by_id, latest)
