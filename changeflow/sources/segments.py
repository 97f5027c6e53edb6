"""Table segments: subdirectories whose names encode all of a stored table's metadata."""

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import StrEnum

# Segment directories use Hive-style partition names, which Spark exposes as this column.
SEGMENT_COLUMN = "segment"

_PATH_SAFE_TAG_PATTERN = re.compile(r"[a-z0-9_.-]{1,80}")


class Operation(StrEnum):
    """The type of write that produced a segment."""

    WRITE = "WRITE"
    APPEND = "APPEND"
    MERGE = "MERGE"
    DELETE = "DELETE"
    OPTIMIZE = "OPTIMIZE"


@dataclass(frozen=True, order=True)
class Segment:
    """The output of a single write, covering versions ``first_version`` through ``version``.

    Appends record a ``file_count`` so streaming consumers can check that they read every file.
    """

    written_ms: int
    version: int
    first_version: int
    operation: Operation
    tag: str
    file_count: int = 0

    @classmethod
    def from_name(cls, name: str) -> "Segment":
        """Parse a segment from its directory name."""
        fields, _, count_suffix = name.partition("=")[2].partition("~")
        version, first_version, written_ms, operation, tag = fields.split("-", 4)
        file_count = int(count_suffix or 0)
        return cls(
            int(written_ms),
            int(version),
            int(first_version),
            Operation(operation),
            tag,
            file_count,
        )

    @property
    def name(self) -> str:
        """The directory name. Names sort by version."""
        versions = f"{self.version:010d}-{self.first_version}"
        count_suffix = f"~{self.file_count}" if self.file_count else ""
        return f"{SEGMENT_COLUMN}={versions}-{self.written_ms}-{self.operation}-{self.tag}{count_suffix}"

    @property
    def written_at(self) -> datetime:
        """The segment's commit timestamp in UTC."""
        return datetime.fromtimestamp(self.written_ms / 1000, UTC)


def to_path_safe_tag(tag: str) -> str:
    """Return the tag if it is safe in a directory name, otherwise its SHA-256 digest."""
    return (
        tag
        if _PATH_SAFE_TAG_PATTERN.fullmatch(tag)
        else hashlib.sha256(tag.encode()).hexdigest()
    )


def get_active_segments(segments: Iterable[Segment]) -> list[Segment]:
    """Return the segments not superseded by an overwrite or compaction, oldest first."""
    active: list[Segment] = []
    for segment in sorted(
        segments, key=lambda s: (-s.version, s.first_version, -s.written_ms)
    ):
        if not active or segment.version == active[-1].first_version - 1:
            active.append(segment)
    return active[::-1]
