"""Running summaries stored in parts, so that a batch writes what it brings and no more.

A summary can be merged: that of a whole is the merge of those of its parts.  Every batch
adds its own summary as a part.  After each ``fan`` batches their parts are merged into one,
after ``fan * fan`` batches those again, and so on.  So a row is rewritten once for each
level, not once for each batch, and few parts have to be read.  Parts are numbered by batch
and never changed: a replayed batch writes the same parts once more, and readers take one
of each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotscope.sources.tables import TableStore


class MergedParts:
    """The parts of one summary table of a store.  ``merge`` combines the rows of several parts."""

    def __init__(
        self, store: TableStore, table: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], fan: int = 8
    ):
        self.store = store
        self.table = table
        self.schema = schema
        self.merge = merge
        self.fan = fan

    def _level(self, level: int) -> str:
        return f"{self.table}-merged-{level}" if level else self.table

    def _merged(self, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        parts = [spark.read.schema(self.schema).parquet(path) for path in paths]
        return self.merge(reduce(DataFrame.unionByName, parts, spark.createDataFrame([], self.schema)))

    def paths(self, after: int = -1, upto: int | None = None, below: int | None = None) -> list[str]:
        """The fewest parts that cover the batches after ``after`` up to ``upto``, of levels below ``below``."""
        levels: list[dict[int, str]] = []
        while below is None or len(levels) < below:
            found = self.store.versions(self._level(len(levels)))
            if not found:
                break
            levels.append(found)
        at = max((n for found in levels[:1] for n in found if upto is None or n <= upto), default=-1)
        chosen = []
        while at > after:
            level = max((i for i, found in enumerate(levels) if at in found and at - self.fan**i >= after), default=None)
            if level is not None:
                chosen.append(levels[level][at])
            at -= self.fan ** (level or 0)
        return chosen

    def add(self, part: DataFrame, batch: int) -> None:
        """Store the summary of one batch, and merge the parts of full levels."""
        self.store.write(self.table, part, version=batch)
        self.merge_levels(batch)

    def merge_levels(self, batch: int) -> None:
        level, span = 1, self.fan
        while (batch + 1) % span == 0:
            parts = self.paths(after=batch - span, upto=batch, below=level)
            self.store.write(self._level(level), self._merged(parts), version=batch)
            level, span = level + 1, span * self.fan

    def read(self, upto: int | None = None) -> DataFrame:
        """The summary of all batches (up to one); no rows before the first."""
        return self._merged(self.paths(upto=upto))
