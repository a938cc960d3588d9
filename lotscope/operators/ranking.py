"""1-based positions in sorted order without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one
task, and one partitioned by a hot key moves that key's rows into one task.
Instead the rows are range-partitioned on the full sort key (so a hot group
is spread over many tasks) and each row gets its position inside its
partition.  One small row per partition and group then tells how many of the
group's rows lie in earlier partitions.  It is joined back on partition and
group, so no join key has more rows than one partition.  The sorted rows are
checkpointed first, so recomputation after a lost executor sees the same
partitions and positions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotscope.sources.tables import shared_folder


def _as_list(value: str | list[str] | tuple[str, ...] | None) -> list[str]:
    if value is None:
        return []
    return [value] if isinstance(value, str) else list(value)


def sorted_parts(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` in order of ``keys`` over its partitions, kept with each row's place.

    ``_part`` numbers the partitions in that order, and ``_row`` ascends within one.
    """
    shared_folder(df.sparkSession)
    return (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def join_parts(rows: DataFrame, parts: DataFrame, groups: list[str]) -> DataFrame:
    """``sorted_parts`` rows with the columns of their partition's and group's row in ``parts``.

    NULL group values match each other.
    """
    keys = ["_part", *groups]
    renamed = parts.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same: Column = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_of{g}")) for g in groups], F.col("_part") == F.col("_of_part"))
    if not groups:  # one row for each task of the sort
        renamed = F.broadcast(renamed)
    return rows.join(renamed, on=same).drop(*[f"_of{k}" for k in keys])


def rank_values(
    df: DataFrame,
    order: str | list[str],
    partition: str | list[str] | None = None,
    name: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Add ``name``: 1-based position by ascending ``order`` within ``partition``.

    Ties in ``order`` get consecutive ranks in an arbitrary order, as with
    ``row_number()``.  NULL partition values form their own group.  ``size`` names a
    column for the number of rows of the group, if it is wanted.
    """
    groups = _as_list(partition)
    rows = sorted_parts(df, groups + _as_list(order))
    parts = rows.groupBy("_part", *groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    kept = [F.sum("_count").over(group).alias(size)] if size else []
    parts = parts.select(
        "_part", *groups, (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"), *kept
    )
    ranked = join_parts(rows, parts, groups).withColumn(name, (F.col("_row") + F.col("_shift")).cast("bigint"))
    return ranked.drop("_part", "_row", "_shift")
