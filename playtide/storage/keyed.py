"""Tables that aggregate incrementally across batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playtide.folders import Folder
from playtide.operators.joins import semi_join_on_keys
from playtide.storage.table import Batch, CommitResult, Table


class KeyedTable(Table):
    """A merge-on-read table that combines batches of partial aggregates into one row per key.

    `combine` reduces a key's rows to one and must be associative and commutative, such as a sum of
    counts or the max of a struct. A merge only appends the batch's partial aggregates, so its cost is
    independent of table size and concurrent writers never conflict. Partial aggregates are combined
    with older rows when small parts are compacted, and the rest are combined at read time.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        clock: str | None = None,
    ):
        super().__init__(folder, schema, clock=clock)
        self._combine = combine

    def merge(
        self, partial_aggregates: DataFrame, batch: Batch | None = None
    ) -> CommitResult:
        """Merge partial aggregates into the table unless the batch is already committed."""
        return self.write(partial_aggregates, batch)

    def read(self) -> DataFrame:
        return self._combined(super().read())

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys, filtering first to avoid aggregating other keys."""
        parts = self.parts()
        return (
            self._combined(semi_join_on_keys(self.scan(parts), keys))
            if parts
            else self.scan(parts)
        )

    def compact(self) -> None:
        """Compact all parts, regardless of size."""
        if parts := self.reserve():
            self.write(self._condense(self.scan(parts)), replacing=parts)

    def _condense(self, df: DataFrame) -> DataFrame:
        return self._combined(df).sortWithinPartitions(self.schema.names[0])

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.schema.names)
