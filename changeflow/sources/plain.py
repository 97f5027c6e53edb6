"""Export stored tables as plain Parquet for tools that do not use this library.

Each version is staged in a *release* directory next to the export, then published by renaming.
If a failure leaves a release unpublished, the next refresh completes it.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from changeflow.runtime.folders import Folder
from changeflow.runtime.scratch import short_lived
from changeflow.sources.segments import Operation
from changeflow.sources.tables import Table

logger = logging.getLogger(__name__)

# Maps releases written by this process to their source tables. Only these exports may be deleted
# or reused as a base snapshot.
_published_table_cache: dict[str, Table] = {}


@dataclass(frozen=True)
class TableExport:
    """A Parquet snapshot of a table as of the last refresh, stored at a fixed ``path``.

    Keyed tables are fully rewritten each time, from the previous export and subsequent changes
    where possible, so the directory must have no other writers. It is briefly missing between the
    two renames that swap it. Exports of append-only tables only add files.
    """

    table: Table
    path: str

    def refresh(self) -> None:
        """Update the export to the table's latest version."""
        release_ids = sorted(
            int(name) for name in self._releases.names() if name.isdigit()
        )
        if release_ids:
            self._put_in_place(release_ids[-1])
        elif self._folder.names():
            raise ValueError(
                f"{self.path} holds files that are not a copy of {self.table.path}"
            )
        release_id = self.table.next_version()
        if release_id in release_ids:
            return
        staging_dir = self._releases / f"_{uuid.uuid4().hex}"
        with short_lived():
            self._rows_after(release_ids[-1] if release_ids else 0).write.parquet(
                (staging_dir / "rows").path
            )
        staging_dir.rename_to(self._releases / str(release_id))
        _published_table_cache[(self._releases / str(release_id)).path] = self.table
        self._put_in_place(release_id)
        if release_ids and self.table.keys:
            self._retire(release_ids[-1], self._releases / str(release_id) / "replaced")

    def read(self) -> DataFrame:
        """Read the export as plain Parquet."""
        return self.table.spark.read.parquet(self.path)

    @property
    def _folder(self) -> Folder:
        return Folder(self.table.spark, self.path)

    @property
    def _releases(self) -> Folder:
        return Folder(self.table.spark, f"{self.path.rstrip('/')}.releases")

    def _rows_after(self, write_count: int) -> DataFrame:
        """Return the next release's rows, given that ``write_count`` writes were exported."""
        table = self.table
        is_own_export = (
            _published_table_cache.get((self._releases / str(write_count)).path)
            == table
        )
        if table.keys and is_own_export and self._folder.names():
            snapshot_df = table.spark.read.schema(table.schema).parquet(self.path)
            return table.caught_up(snapshot_df, write_count - 1)
        if table.keys or not write_count:
            return table.read()
        new_segments = [
            segment for segment in table.history() if segment.version >= write_count
        ]
        appends = [
            segment for segment in new_segments if segment.operation == Operation.APPEND
        ]
        if len(appends) < table.next_version() - write_count:
            raise ValueError(f"{table.path} was rewritten; publish it at a new path")
        return table.read_with_files(appends).drop("file_path")

    def _put_in_place(self, release_id: int) -> None:
        data_dir = self._releases / str(release_id) / "rows"
        if not data_dir.exists():
            return
        if self.table.keys and self._folder.exists():
            self._folder.rename_to(self._releases / str(release_id) / "replaced")
        if not self._folder.exists():
            data_dir.rename_to(self._folder)
        for name in data_dir.names():
            if name.endswith(".parquet"):
                (data_dir / name).rename_to(self._folder / name)

    def _retire(self, release_id: int, replaced_dir: Folder) -> None:
        release_path = (self._releases / str(release_id)).path
        if release_path in _published_table_cache:
            del _published_table_cache[release_path]
            replaced_dir.remove()
        else:
            logger.info(
                "%s was written by another run and is no longer in use",
                replaced_dir.path,
            )
