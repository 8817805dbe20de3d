"""Ordered logic that no single window states: groups of any size, and folds with a state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import stored

# Values of a list that stand together in one row.
LIST_CHUNK = 1000


def last_known(rows: DataFrame, group: str, block: str, position: str, value: Column, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the last non-null ``value`` in the group up to each row.

    A group may be of any size, since no task has to hold it. ``block`` numbers bounded stretches
    of the group that follow one another in ``position``. Each block is walked on its own, and
    what the blocks before it end with comes from a table of one row per block.
    """
    known = F.when(value.isNotNull(), F.col(position))
    ends = rows.groupBy(group, block).agg(F.max_by(value, known).alias("_end"))
    earlier = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select(group, block, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    so_far = Window.partitionBy(group, block).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.withColumn(name, F.last(value, ignorenulls=True).over(so_far))
    return inside.join(before, [group, block]).withColumn(name, F.coalesce(name, "_before")).drop("_before")


def total_before(rows: DataFrame, group: str, order: str, amount: str, name: str) -> DataFrame:
    """``rows`` with a column ``name``: the sum of ``amount`` over the earlier rows of the group.

    A group may be of any size. The rows are sorted over all tasks and stored with the number of
    their partition; the sums of earlier partitions come from a table with one row for each
    partition and group.
    """
    placed = rows.orderBy(group, order).withColumn("_part", F.spark_partition_id())
    placed = stored(placed, "rows-in-order")
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    carried = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.sum("_sum").over(before(group, "_part")).alias("_carried"))
    inside = placed.withColumn(name, F.sum(amount).over(before("_part", group, order)))
    joined = inside.join(carried, (F.col("_part") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
    total = F.coalesce(name, F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return joined.withColumn(name, total).select(*rows.columns, name)


def lists_in_chunks(counted: DataFrame, key: str, value: str, name: str, size: int = LIST_CHUNK) -> DataFrame:
    """``(key, chunk, name)``: each key's sorted values as lists of ``size``, numbered from 0.

    ``counted`` has ``key``, ``value`` and ``n``, the times that the value occurs. All lists but
    a key's last are full, and its chunks in order give its whole list. No list grows with the data.
    """
    placed = total_before(counted, key, value, "n", "_start")
    end = F.col("_start") + F.col("n")
    cut = placed.withColumn("chunk", F.explode(F.sequence(F.floor(F.col("_start") / size), F.floor((end - 1) / size))))
    here = F.least(end, (F.col("chunk") + 1) * size) - F.greatest("_start", F.col("chunk") * size)
    lists = cut.groupBy(key, "chunk").agg(F.sort_array(F.collect_list(F.struct(value, here.cast("int").alias("n")))).alias("v"))
    return lists.select(key, "chunk", F.flatten(F.transform("v", lambda x: F.array_repeat(x[value], x.n))).alias(name))


def ordered_fold(df: DataFrame, key: str, order: list[str], values: list[str], zero: Column,
                 step: Callable[[Column, Column], Column], finish: Callable[[Column], Column] | None = None) -> DataFrame:
    """Fold each key's values in ``order`` with JVM-side ``aggregate`` (no Python).

    ``step(acc, x)`` sees ``x`` as a struct of ``order`` and ``values`` fields. A key's values must
    fit one row.
    """
    series = df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*order, *values))).alias("_series"))
    folded = F.aggregate("_series", zero, step, finish) if finish else F.aggregate("_series", zero, step)
    return series.select(key, folded.alias("result"))
