"""Tabular reports over raw delimited lines: visitor counts, group means and totals,
multi-source co-grouping, payroll and row numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidepool.session import stored

from tidepool.functions.parsing import drop_trailing_cr, is_blank, is_integer, strip_white
from tidepool.functions.tokens import split_all_fields, split_fields



def lines_with_field_containing(lines: DataFrame, needle: str, index: int = 19, min_fields: int = 20,
                                sep: str = ",", line: str = "line") -> DataFrame:
    """Rows whose line has at least ``min_fields`` fields and whose field ``index`` contains
    ``needle`` (literal, case-sensitive). Quotes are not honoured; trailing empty fields
    are not counted."""
    fields = split_fields(line, sep)
    return lines.where((F.size(fields) >= min_fields) & F.get(fields, index).contains(F.lit(needle)))


def count_by_name(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """``(name, n)`` with ``name = field0 + ', ' + field1`` exactly as written."""
    fields = split_fields(line, sep)
    name = F.concat(F.get(fields, 0), F.lit(", "), F.get(fields, 1))
    return lines.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n"))


def sort_within_groups(df: DataFrame, key: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Secondary sort: all rows of a key in one partition, sorted by key and ``order``."""
    placed = df.repartition(partitions, key) if partitions else df.repartition(key)
    return placed.sortWithinPartitions(key, *order)


def top_k(counts: DataFrame, k: int = 50, value: str = "n", key: str = "name") -> DataFrame:
    """The ``k`` largest counts, ties broken by key; planned as a top-k, not a full sort."""
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def county_measures(lines: DataFrame, index: int = 9, min_fields: int = 10, line: str = "line") -> DataFrame:
    """``(state, measure)`` from raw county lines.

    Lines are split at every comma (quotes not honoured, trailing empty fields not
    counted). A line is used when it has at least ``min_fields`` fields, field ``index`` is
    an integer and field 1 is not blank; the state is field 1 without surrounding white
    space, case kept.
    """
    fields = split_fields(line, ",")
    state = F.get(fields, 1)
    measure = F.get(fields, index)
    used = (F.size(fields) >= min_fields) & is_integer(measure) & ~is_blank(state)
    return lines.where(used).select(
        strip_white(state).alias("state"), measure.try_cast("bigint").alias("measure")
    )


def group_mean(pairs: DataFrame, key: str = "state", value: str = "measure") -> DataFrame:
    """Plain mean per key: integer sum over all used rows divided by their number.

    Partial sums and counts are merged by Spark's partial aggregation, never averaged as
    means of means.
    """
    return pairs.groupBy(key).agg((F.sum(value).cast("double") / F.count(value)).alias("mean"))


def shard_by_initial(df: DataFrame, key: str, shards: int, base: int = 0) -> DataFrame:
    """Add ``shard = (code point of the key's first character - base) mod shards``."""
    return df.withColumn("shard", F.pmod(F.ascii(key) - F.lit(base), F.lit(shards)).cast("int"))


def place_populations(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(state, population)`` from tab-separated place lines (field 0 and field 4).

    One trailing carriage return is dropped; lines need at least 5 fields and an integer
    field 4 (``NA`` and ``123.0`` are skipped).
    """
    fields = split_all_fields(drop_trailing_cr(F.col(line)), "\t")
    population = F.get(fields, 4)
    return lines.where((F.size(fields) >= 5) & is_integer(population)).select(
        F.get(fields, 0).alias("state"), population.try_cast("bigint").alias("population")
    )


def totals(pairs: DataFrame, key: str = "state", value: str = "population") -> DataFrame:
    """``(key, total)``: 64-bit integer sum per key."""
    return pairs.groupBy(key).agg(F.sum(value).cast("bigint").alias("total"))


def county_names(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(state, name)`` from county lines: field 1 stripped, field 0, headers skipped."""
    fields = split_all_fields(F.col(line), ",")
    keep = ~is_blank(F.col(line)) & (F.size(fields) >= 2) & (F.get(fields, 0) != "county")
    return lines.where(keep).select(strip_white(F.get(fields, 1)).alias("state"), F.get(fields, 0).alias("name"))


def place_names(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(state, name)`` from tab-separated place lines: field 0 and field 1."""
    fields = split_all_fields(drop_trailing_cr(F.col(line)), "\t")
    return lines.where(F.size(fields) >= 2).select(F.get(fields, 0).alias("state"), F.get(fields, 1).alias("name"))


def union_sources(*sources: DataFrame) -> DataFrame:
    """Bag union of inputs parsed each its own way, matched by column name."""
    combined = sources[0]
    for other in sources[1:]:
        combined = combined.unionByName(other)
    return combined


def audit_counts(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count the rows of ``df`` while a job runs over it (no extra pass).

    Returns the observed DataFrame, to be used in place of ``df``, and an Observation
    whose ``get["rows"]`` is available once an action over it has finished.
    """
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def cogroup_values(*sources: DataFrame, key: str = "state", value: str = "name") -> DataFrame:
    """Gather, per key, the values of every source, sorted by code point, repeats kept.

    Sources are combined with a bag union, so keys found in one source survive and no
    cross product is formed. Repeated values are first counted, so the per-key gather
    moves one entry per distinct value.
    """
    union = union_sources(*[source.select(key, value) for source in sources])
    counted = union.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(value, "n"))).alias("v"))
    return grouped.select(
        key, F.flatten(F.transform("v", lambda x: F.array_repeat(x[value], x["n"].cast("int")))).alias(value + "s")
    )


def payroll(employees: DataFrame, key: str = "department", value: str = "salary") -> DataFrame:
    """Total salary per department as stored (null departments form one group).

    The sum is null when every salary of the group is null.
    """
    return employees.groupBy(key).agg(F.sum(F.col(value).cast("double")).alias("total"))


def number_rows(df: DataFrame, order: str, name: str = "mapkey") -> DataFrame:
    """Add the 0-based position of each row in ``order`` order, without gaps.

    The rows are sorted over all tasks and stored once with the number of their partition
    and their place in it. A position is that place plus the rows of earlier partitions,
    which are counted in a table of one row per partition.
    """
    # Spark puts the partition into the upper bits of this id and the place into the lower 33.
    placed = stored(df.orderBy(order).withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("_part", part).join(offsets, "_part").withColumn(name, position).drop("_part", "_offset", "_place")


def value_counts(*sources: DataFrame, key: str = "state", value: str = "name") -> DataFrame:
    """``(key, value, n)``: in how many rows of all sources together each pair occurs."""
    union = union_sources(*[source.select(key, value) for source in sources])
    return union.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def report_lines(top: DataFrame, width: int = 35) -> DataFrame:
    """``(position, line)`` of a short list of names and counts, most first, ties by name.

    Each name is filled up with spaces to ``width`` characters, never cut, and followed by
    its count. ``top`` holds a few rows only, as ``top_k`` returns them.
    """
    position = F.row_number().over(Window.orderBy(F.col("n").desc(), "name"))
    filled = F.concat("name", F.repeat(F.lit(" "), F.lit(width) - F.length("name")), F.col("n").cast("string"))
    return top.select(position.alias("position"), filled.alias("line"))
