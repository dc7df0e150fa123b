"""Versioned outputs that are replaced atomically without overwriting or deleting files.

Each write goes to a new ``version=N`` directory and is committed by creating a marker file in it.
Readers use the highest committed version. Partial writes are therefore never visible, the previous
version stays readable throughout, and there is no need for directory renames, which object stores
do not support. Assumes a single writer at a time.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ludorec.runtime.files import Location

VERSION_PREFIX = "version="
COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Commit:
    """Commit marker metadata listing the versions that make up the output, oldest first."""

    versions: list[int]
    schema: dict | None = None
    batch_id: int | None = None

    def to_json(self) -> str:
        """Serialize to JSON, storing consecutive versions as ranges so appends do not grow it."""
        version_set = set(self.versions)
        starts = [
            version for version in self.versions if version - 1 not in version_set
        ]
        ends = [version for version in self.versions if version + 1 not in version_set]
        ranges = list(zip(starts, ends))
        return json.dumps(
            {"runs": ranges, "schema": self.schema, "batch_id": self.batch_id}
        )

    @classmethod
    def from_json(cls, text: str) -> "Commit":
        """Parse a commit marker that lists either version ranges or individual versions."""
        fields = json.loads(text)
        versions = [
            n for start, end in fields.pop("runs", []) for n in range(start, end + 1)
        ]
        return cls(**{"versions": versions, **fields})


class VersionedFolder:
    """Numbered version directories under a root. The latest committed version is current."""

    def __init__(self, root: Location):
        self.root = root
        self._last_written = 0

    def folder(self, version: int) -> Location:
        """Return the directory of the given version."""
        return self.root / f"{VERSION_PREFIX}{version}"

    def next_version(self) -> int:
        """Return a version number above all existing versions, including uncommitted ones."""
        return max(self._recent_versions(), default=0) + 1

    def commit(self, commit: Commit) -> None:
        """Write the commit marker, making the commit's last version current."""
        version_dir = self.folder(commit.versions[-1])
        if not version_dir.create_file(COMMIT_MARKER, commit.to_json()):
            raise FileExistsError(f"another writer committed {version_dir.uri}")
        self._last_written = commit.versions[-1]

    def last_commit(self) -> Commit | None:
        """Return the latest commit, or None if nothing has been committed."""
        for version in reversed(self._recent_versions()):
            marker = self.folder(version) / COMMIT_MARKER
            if marker.exists():
                return Commit.from_json(marker.read_text())
        return None

    def current(self) -> Location:
        """Return the directory of the current version."""
        return self.folder(self._required_commit().versions[-1])

    def superseded(self) -> list[Location]:
        """List older and abandoned directories unused by new readers, for a retention policy."""
        active = self._required_commit().versions
        return [
            self.folder(n)
            for n in self._versions()
            if n < active[-1] and n not in active
        ]

    def _required_commit(self) -> Commit:
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing has been committed in {self.root.uri}")
        return commit

    def _recent_versions(self) -> list[int]:
        """Return candidates for the current version, avoiding a directory listing per batch."""
        if self._last_written and not self.folder(self._last_written + 1).exists():
            return [self._last_written]
        return self._versions()

    def _versions(self) -> list[int]:
        names = [name for name in self.root.names() if name.startswith(VERSION_PREFIX)]
        return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in names)


class VersionedTable(VersionedFolder):
    """A Parquet table with atomic replace and append operations.

    Streams pass a ``batch_id`` to make writes idempotent: replayed batches are ignored.
    """

    def read(self, skip: int = 0) -> DataFrame:
        """Read the table as of the current commit, excluding its ``skip`` oldest versions."""
        commit = self._required_commit()
        schema = StructType.fromJson(commit.schema)
        paths = [self.folder(version).uri for version in commit.versions[skip:]]
        return self.root.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, batch_id, partition_by, keep=0)

    def append(
        self, df: DataFrame, batch_id: int | None = None, keep: int | None = None
    ) -> None:
        """Append to an unpartitioned table, retaining only its ``keep`` oldest versions if set."""
        self._write(df, batch_id, (), keep)

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        partition_by: Sequence[str],
        keep: int | None,
    ) -> None:
        previous = self.last_commit() or Commit([])
        if None not in (batch_id, previous.batch_id) and batch_id <= previous.batch_id:
            return
        version = self.next_version()
        df.write.parquet(self.folder(version).uri, partitionBy=list(partition_by))
        versions = [*previous.versions[:keep], version]
        latest_batch_id = previous.batch_id if batch_id is None else batch_id
        self.commit(Commit(versions, df.schema.jsonValue(), latest_batch_id))


def overwrite_table(
    df: DataFrame, root: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the table at ``root`` with ``df`` and read it back."""
    table = VersionedTable(root)
    table.replace(df, partition_by=partition_by)
    return table.read()
