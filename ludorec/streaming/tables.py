"""Streaming sink tables that apply each micro-batch exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from ludorec.runtime.files import Location
from ludorec.sources.versions import VersionedTable


class UpsertTable:
    """A merge-on-read table with the latest row per key by ``newest_by``, then by write order.

    Batches are appended as is, so write cost does not grow with the table, and readers deduplicate
    by key. Beyond ``max_parts`` parts, the newest parts are compacted. An older part is included
    only once the newer parts total half its size, so each row is rewritten a logarithmic number of
    times.
    """

    def __init__(
        self,
        root: Location,
        keys: Sequence[str],
        newest_by: Sequence[str] = (),
        max_parts: int = 16,
    ):
        self._table = VersionedTable(root)
        self._max_parts = max_parts
        self._keys = list(keys)
        self._order = [*newest_by, "batch_id"]

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows with unique keys, skipping the batch if it is already committed."""
        updates_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        if self._n_parts() < self._max_parts:
            self._table.append(updates_df, batch_id)
        else:
            n_retained = self._n_large_parts()
            compacted_df = self._newest(
                self._table.read(skip=n_retained).unionByName(updates_df)
            )
            self._table.append(compacted_df, batch_id, keep=n_retained)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._table.read()
        return (self._newest(df) if self._n_parts() > 1 else df).drop("batch_id")

    def _n_parts(self) -> int:
        commit = self._table.last_commit()
        return len(commit.versions) if commit else 0

    def _n_large_parts(self) -> int:
        sizes = [
            self._table.folder(n).size() for n in self._table.last_commit().versions
        ]
        n_retained = len(sizes) - 1
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        return n_retained

    def _newest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self._keys))
        latest_df = df.groupBy(self._keys).agg(
            max_by(values, struct(self._order)).alias("row")
        )
        return latest_df.select(*self._keys, "row.*").select(df.columns)


class TotalsTable:
    """Running totals per key. Every batch rewrites the table, so key cardinality must be low."""

    def __init__(self, root: Location, keys: Sequence[str]):
        self._table = VersionedTable(root)
        self._keys = list(keys)

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Add one row of sums per key to the totals, skipping the batch if already committed."""
        if self._table.last_commit() is not None:
            sum_exprs = [
                F.sum(name).alias(name)
                for name in sums.columns
                if name not in self._keys
            ]
            sums = (
                self._table.read().unionByName(sums).groupBy(self._keys).agg(*sum_exprs)
            )
        self._table.replace(sums, batch_id)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()
