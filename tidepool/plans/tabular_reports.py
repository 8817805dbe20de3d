"""Tabular jobs over a folder of tables (``visit_lines``, ``county_lines``,
``population_lines``, ``staff``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import tabular as ops
from tidepool.operators.extend import LIST_CHUNK, lists_in_chunks
from tidepool.sources.tables import read_table

VISITEE_NEEDLE = "POTUS"
TOP_VISITORS = 50
STATE_SHARDS = 5


def visits_to_needle(spark: SparkSession, tables: str, needle: str = VISITEE_NEEDLE) -> DataFrame:
    """Visitor-record lines whose visitee field (19) contains ``needle``."""
    lines = read_table(spark, tables, "visit_lines")
    return ops.lines_with_field_containing(lines, needle).select("line")


_VISITS_SQL = """
WITH f AS (SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM visit_lines),
m AS (SELECT * FROM f WHERE len(fields) >= 20 AND contains(fields[20], 'POTUS'))
"""

VISITS_TO_NEEDLE_SQL = _VISITS_SQL + "SELECT line FROM m"


def visitor_counts(spark: SparkSession, tables: str, needle: str = VISITEE_NEEDLE) -> DataFrame:
    """Number of matching visits per visitor name (``last, first`` as written)."""
    return ops.count_by_name(visits_to_needle(spark, tables, needle))


VISITOR_COUNTS_SQL = _VISITS_SQL + "SELECT fields[1] || ', ' || fields[2] AS name, count(*) AS n FROM m GROUP BY 1"


def top_visitors(spark: SparkSession, tables: str, needle: str = VISITEE_NEEDLE, k: int = TOP_VISITORS) -> DataFrame:
    """The ``k`` visitors with the most matching visits, most first, ties by name."""
    return ops.top_k(visitor_counts(spark, tables, needle), k)


TOP_VISITORS_SQL = _VISITS_SQL + """
SELECT fields[1] || ', ' || fields[2] AS name, count(*) AS n FROM m GROUP BY 1 ORDER BY n DESC, name LIMIT 50
"""


def state_mean_measure(spark: SparkSession, tables: str) -> DataFrame:
    """Mean of the county median-income field (9) per state."""
    return ops.group_mean(ops.county_measures(read_table(spark, tables, "county_lines")))


_COUNTY_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM county_lines),
u AS (SELECT trim(fields[2], ' \t\n\r\f\v') AS state, CAST(fields[10] AS BIGINT) AS measure FROM f
      WHERE len(fields) >= 10 AND regexp_full_match(fields[10], '-?[0-9]+')
        AND NOT regexp_full_match(fields[2], '[ \t\n\r\f\v]*'))
"""

STATE_MEAN_MEASURE_SQL = _COUNTY_SQL + "SELECT state, CAST(sum(measure) AS DOUBLE) / count(*) AS mean FROM u GROUP BY state"


def state_mean_sharded(spark: SparkSession, tables: str, shards: int = STATE_SHARDS) -> DataFrame:
    """State means with ``shard`` = code point of the state's first character mod ``shards``."""
    return ops.shard_by_initial(state_mean_measure(spark, tables), "state", shards)


STATE_MEAN_SHARDED_SQL = _COUNTY_SQL + """
SELECT state, CAST(sum(measure) AS DOUBLE) / count(*) AS mean, CAST(unicode(state) % 5 AS INTEGER) AS shard
FROM u GROUP BY state
"""


def population_totals_ordered(spark: SparkSession, tables: str) -> DataFrame:
    """Total population per state key, in key order."""
    pairs = ops.place_populations(read_table(spark, tables, "population_lines"))
    return ops.totals(pairs).orderBy("state")


POPULATION_TOTALS_ORDERED_SQL = """
WITH f AS (SELECT string_split(regexp_replace(line, '\r$', ''), '\t') AS fields FROM population_lines)
SELECT fields[1] AS state, CAST(sum(CAST(fields[5] AS BIGINT)) AS BIGINT) AS total FROM f
WHERE len(fields) >= 5 AND regexp_full_match(fields[5], '-?[0-9]+')
GROUP BY 1 ORDER BY 1
"""


def state_cogroup(spark: SparkSession, tables: str) -> DataFrame:
    """Per state code, all county and place names of both sources, sorted."""
    counties = ops.county_names(read_table(spark, tables, "county_lines"))
    places = ops.place_names(read_table(spark, tables, "population_lines"))
    return ops.cogroup_values(counties, places)


STATE_COGROUP_SQL = """
WITH c AS (SELECT string_split(line, ',') AS f FROM county_lines
           WHERE NOT regexp_full_match(line, '[ \t\n\r\f\v]*')),
p AS (SELECT string_split(regexp_replace(line, '\r$', ''), '\t') AS f FROM population_lines),
kv AS (SELECT trim(f[2], ' \t\n\r\f\v') AS state, f[1] AS name FROM c WHERE len(f) >= 2 AND f[1] <> 'county'
       UNION ALL
       SELECT f[1], f[2] FROM p WHERE len(f) >= 2)
SELECT state, list_sort(list(name)) AS names FROM kv GROUP BY state
"""


def _staff(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "staff")


def department_payroll(spark: SparkSession, tables: str) -> DataFrame:
    """Total salary per department as stored; only department and salary are read."""
    return ops.payroll(_staff(spark, tables).select("department", "salary"))


DEPARTMENT_PAYROLL_SQL = """
SELECT department, CAST(sum(CAST(salary AS DECIMAL(28, 8))) AS DOUBLE) AS total FROM staff GROUP BY department
"""


def export_salary_rows(spark: SparkSession, tables: str) -> DataFrame:
    """``(department, salary, mapkey)`` with ``mapkey`` the 0-based position in id order."""
    numbered = ops.number_rows(_staff(spark, tables).select("id", "department", "salary"), "id")
    return numbered.select("department", "salary", "mapkey")


EXPORT_SALARY_ROWS_SQL = """
SELECT department, salary, row_number() OVER (ORDER BY id) - 1 AS mapkey FROM staff
"""


def state_name_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How often each county or place name occurs in each state."""
    counties = ops.county_names(read_table(spark, tables, "county_lines"))
    places = ops.place_names(read_table(spark, tables, "population_lines"))
    return ops.value_counts(counties, places)


def state_name_chunks(spark: SparkSession, tables: str, size: int = LIST_CHUNK) -> DataFrame:
    """All county and place names of each state, sorted, in numbered chunks of ``size``."""
    return lists_in_chunks(state_name_counts(spark, tables), "state", "name", "names", size)


_STATE_NAMES_SQL = """
WITH c AS (SELECT string_split(line, ',') AS f FROM county_lines),
p AS (SELECT string_split(regexp_replace(line, '\r$', ''), '\t') AS f FROM population_lines),
kv AS (SELECT trim(f[2], ' \t\n\r\f\v') AS state, f[1] AS name FROM c WHERE len(f) >= 2 AND f[1] <> 'county'
       UNION ALL
       SELECT f[1], f[2] FROM p WHERE len(f) >= 2)
"""

STATE_NAME_COUNTS_SQL = _STATE_NAMES_SQL + "SELECT state, name, count(*) AS n FROM kv GROUP BY state, name"

STATE_NAME_CHUNKS_SQL = _STATE_NAMES_SQL + f""",
r AS (SELECT state, name, (row_number() OVER (PARTITION BY state ORDER BY name) - 1) // {LIST_CHUNK} AS chunk FROM kv)
SELECT state, chunk, list_sort(list(name)) AS names FROM r GROUP BY state, chunk
"""


def visitor_report(spark: SparkSession, tables: str, needle: str = VISITEE_NEEDLE, k: int = TOP_VISITORS) -> DataFrame:
    """The ``k`` most frequent visitors as numbered report lines."""
    return ops.report_lines(top_visitors(spark, tables, needle, k))


VISITOR_REPORT_SQL = _VISITS_SQL + """,
t AS (SELECT fields[1] || ', ' || fields[2] AS name, count(*) AS n FROM m GROUP BY 1 ORDER BY n DESC, name LIMIT 50)
SELECT row_number() OVER (ORDER BY n DESC, name) AS position,
       name || repeat(' ', greatest(35 - length(name), 0)) || n AS line
FROM t
"""
