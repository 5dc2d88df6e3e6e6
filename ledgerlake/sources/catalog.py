"""Catalog registration of Parquet table folders, schema refresh and ad hoc SQL.

A folder of tables becomes a namespace of external tables, one per
sub-folder. Refreshing re-reads the files with schema merging: new columns
are picked up (NULL in older files), and a table whose folder vanished is
kept and reported rather than dropped.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerlake.sources.errors import reason
from ledgerlake.sources.files import child_folders, replace_folder

log = logging.getLogger(__name__)

COLUMNS_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_position", IntegerType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
])

CHANGES_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("change", StringType()),
])


def scan(spark: SparkSession, table: str) -> DataFrame:
    """A catalogued table or view by name, or a Parquet folder by path."""
    if "/" in table or ":" in table:
        return spark.read.parquet(table)
    return spark.table(table)


def table_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Sub-folders of ``root``, as {name: path}; data files are not listed."""
    return {t: f"{root.rstrip('/')}/{t}" for t in child_folders(spark, root)}


def drop_definition(spark: SparkSession, name: str) -> None:
    """Forget a table's definition; its files stay.

    Dropping a managed table would delete its data, so one is refused.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"refusing to replace {name}: it is a managed table, whose data would go with it")
    spark.sql(f"DROP TABLE {name}")


def describe_tables(spark: SparkSession, namespace: str, tables: list[str]) -> DataFrame:
    """(table_name, column_position, column_name, data_type) as the catalog reports them."""
    rows = []
    for t in tables:
        for i, col in enumerate(spark.catalog.listColumns(f"{namespace}.{t}"), start=1):
            rows.append((t, i, col.name, col.dataType))
    return spark.createDataFrame(rows, COLUMNS_SCHEMA)


def _create(spark: SparkSession, namespace: str, table: str, path: str) -> None:
    drop_definition(spark, f"{namespace}.{table}")
    spark.sql(
        f"CREATE TABLE {namespace}.{table} USING parquet "
        f"OPTIONS (mergeSchema 'true') LOCATION '{path}'"
    )


def discover_tables(spark: SparkSession, root: str, namespace: str) -> DataFrame:
    """Register each Parquet folder under ``root`` as ``namespace.<folder>`` and list its columns.

    Re-running registers nothing twice: an existing table is left as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    folders = table_folders(spark, root)
    for table, path in folders.items():
        if not spark.catalog.tableExists(f"{namespace}.{table}"):
            _create(spark, namespace, table, path)
    return describe_tables(spark, namespace, list(folders))


def refresh_tables(spark: SparkSession, root: str, namespace: str) -> DataFrame:
    """Re-crawl the folders; report each column as added, unchanged, removed,
    retyped, table_added or table_vanished, and re-register changed tables."""
    folders = table_folders(spark, root)
    registered = [t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary]
    changes: list[tuple[str, str, str]] = []
    for table in sorted(set(registered) | set(folders)):
        old = {c.name: c.dataType for c in spark.catalog.listColumns(f"{namespace}.{table}")} \
            if table in registered else {}
        if table not in folders:
            changes += [(table, c, "table_vanished") for c in old]
            continue
        merged = spark.read.option("mergeSchema", True).parquet(folders[table]).schema
        new = {f.name: f.dataType.simpleString() for f in merged.fields}
        if not old:
            changes += [(table, c, "table_added") for c in new]
        else:
            for c in [*old, *[n for n in new if n not in old]]:
                if c not in new:
                    changes.append((table, c, "removed"))
                elif c not in old:
                    changes.append((table, c, "added"))
                else:
                    changes.append((table, c, "unchanged" if old[c] == new[c] else "retyped"))
        if old != new:
            _create(spark, namespace, table, folders[table])
    return spark.createDataFrame(changes, CHANGES_SCHEMA)


REPORT_SCHEMA = StructType([
    StructField("status", StringType()),
    StructField("row_count", LongType()),
    StructField("bytes_scanned", LongType()),
    StructField("error", StringType()),
])


ROWS_SCHEMA = "query_id string, column_names array<string>, cells array<string>, error string, output_path string"


@dataclass
class SqlRun:
    """The outcome of an ad hoc statement: its rows (when it ran) and a report row."""

    result: DataFrame | None
    report: DataFrame


def _bytes_read(spark: SparkSession, group: str) -> int | None:
    """Bytes that the jobs of a group read from storage, as their tasks counted them.

    None when Spark no longer has the count; the statement's result doesn't depend on it.
    """
    context = spark.sparkContext._jsc.sc()
    try:
        context.listenerBus().waitUntilEmpty(10_000)
        tracker = spark.sparkContext.statusTracker()
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]
        stages = {stage for job in jobs if job for stage in job.stageIds}
        return sum(context.statusStore().lastStageAttempt(stage).inputBytes() for stage in stages)
    except Py4JJavaError as error:
        log.warning("bytes read are unknown: %s", reason(error))
        return None


def run_sql(spark: SparkSession, text: str, results_dir: str | None = None) -> SqlRun:
    """Run caller-supplied SQL over the registered tables.

    The result is written once to ``results_dir`` when given (and read back
    from there), so counting it does not run the query twice. The report
    gives the status, the row count, the bytes its tasks read (only of the
    columns they need), or the failure reason.
    """
    group = f"sql-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "ad hoc SQL")
    try:
        df = spark.sql(text)
        if results_dir:
            replace_folder(spark, results_dir, _named_apart(df).write.parquet)
            scanned = _bytes_read(spark, group)
            df = spark.read.parquet(results_dir).toDF(*df.columns)
            rows = df.count()
        else:
            rows = df.count()
            scanned = _bytes_read(spark, group)
        report = spark.createDataFrame([("succeeded", rows, scanned, None)], REPORT_SCHEMA)
        return SqlRun(df, report)
    except Exception as exc:  # reported to the caller, like a failed query state
        return SqlRun(None, spark.createDataFrame([("failed", None, None, reason(exc))], REPORT_SCHEMA))
    finally:
        for key in ("spark.jobGroup.id", "spark.job.description"):
            spark.sparkContext.setLocalProperty(key, None)


def _named_apart(df: DataFrame) -> DataFrame:
    """Columns whose names repeat get their position added, as files need distinct names."""
    names = [c.lower() for c in df.columns]
    return df.toDF(*(c if names.count(c.lower()) == 1 else f"{c}_{i}" for i, c in enumerate(df.columns, 1)))


def run_statements(spark: SparkSession, statements: dict[str, str], results_root: str) -> DataFrame:
    """Run labelled SQL statements and return every row of every result, as text.

    Columns: ``query_id``, ``column_names``, ``cells`` (same order, NULL stays NULL),
    ``error`` and ``output_path``, where the result itself was written with its own
    types. A result without rows gives one row with NULL cells; a failed
    statement one with its reason, and the others still run.
    """
    parts = []
    for label, text in statements.items():
        path = f"{results_root.rstrip('/')}/{label}"
        run = run_sql(spark, text, path)
        report = run.report.first()
        log.info("%s: %s, %s rows, %s bytes read", label, report.status, report.row_count, report.bytes_scanned)
        if run.result is None:
            parts.append(spark.createDataFrame([(label, None, None, report.error, None)], ROWS_SCHEMA))
            continue
        names = run.result.columns
        cells = run.result.toDF(*(f"c{i}" for i in range(len(names))))
        values = F.array(*(F.col(c).cast("string") for c in cells.columns))
        if not report.row_count:
            cells, values = spark.range(1), F.lit(None).cast("array<string>")
        parts.append(
            cells.select(
                F.lit(label).alias("query_id"),
                F.array(*map(F.lit, names)).alias("column_names"),
                values.alias("cells"),
                F.lit(None).cast("string").alias("error"),
                F.lit(path).alias("output_path"),
            )
        )
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ROWS_SCHEMA)
