"""Landing-folder ingestion: CSV extracts converted to Parquet tables as they arrive.

One file-stream query per table watches ``<landing>/<table>_*.csv``. The
Parquet file sink commits each micro-batch in its own metadata log and the
checkpoint records which files were read, so a stop and restart resumes
where it left off: every arriving file is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.sources.convert import MULTI_LINE_TABLES
from ledgerlake.tables import MARKETPLACE_SCHEMAS


RAW = "raw_record"


def landing_stream(spark: SparkSession, landing: str, table: str, schema: StructType) -> DataFrame:
    """A stream of the records of ``<table>_*.csv`` files arriving in ``landing``.

    Every field is read as text and ``raw_record`` is set where the number of fields
    is wrong. Lines may end in LF or CRLF, whatever each file uses; a line break
    inside quotes stays as it is.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(RAW, StringType())])
    reader = (
        spark.readStream.schema(text)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RAW)
        .option("columnPruning", False)
        .option("maxFilesPerTrigger", 16)
    )
    if table not in MULTI_LINE_TABLES:
        return reader.csv(f"{landing.rstrip('/')}/{table}_*.csv")
    # Records end at LF; a CR before it then belongs to no field.
    rows = reader.option("multiLine", True).option("lineSep", "\n").csv(f"{landing.rstrip('/')}/{table}_*.csv")
    last = schema.fields[-1].name
    return rows.withColumn(last, F.regexp_replace(last, "\r$", ""))


def split_records(records: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Typed rows, and the records with a wrong number of fields or a value of the wrong type."""
    blank = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields}
    typed = {f.name: blank[f.name].try_cast(f.dataType) for f in schema.fields}
    malformed = F.col(RAW).isNotNull()
    for f in schema.fields:
        if not isinstance(f.dataType, StringType):  # any text is a string
            malformed |= blank[f.name].isNotNull() & typed[f.name].isNull()
    good = records.where(~malformed).select(*(value.alias(name) for name, value in typed.items()))
    return good, records.where(malformed)


def convert_landing(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoints: str,
    tables: dict[str, StructType] = MARKETPLACE_SCHEMAS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Convert arriving files per table: rows go to ``tables/<table>``, malformed records as
    text to ``quarantine/<table>`` (a stream of its own over the same files). Without ``every`` each stream processes
    what has arrived and stops (rerun later to pick up new files); with it
    (such as "5 minutes") the streams keep running and are returned."""
    queries = []
    for table, schema in tables.items():
        good, malformed = split_records(landing_stream(spark, landing, table, schema), schema)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        for rows, progress, folder in ((good, table, "tables"), (malformed, f"{table}_quarantine", "quarantine")):
            writer = rows.writeStream.format("parquet").option(
                "checkpointLocation", f"{checkpoints.rstrip('/')}/{progress}"
            )
            queries.append(writer.trigger(**trigger).start(f"{out_root.rstrip('/')}/{folder}/{table}"))
    if not every:
        for q in queries:
            q.awaitTermination()
    return queries


COUNTS_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def landed_counts(spark: SparkSession, out_root: str, tables=MARKETPLACE_SCHEMAS) -> DataFrame:
    """Row count of every landed table (reads only committed files)."""
    frames = [
        spark.read.schema(schema).parquet(f"{out_root.rstrip('/')}/tables/{t}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t, schema in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
