"""CSV to Parquet conversion with a status report per file.

One Spark job per file: the CSV is parsed with the table's declared schema,
row and NULL counts are gathered by an ``Observation`` on the same pass that
writes Snappy Parquet to ``<out>/tables/<table>/`` (replacing an earlier
run), and file sizes come from the storage listing. A failure is reported in
the status row, never raised and never reported as success.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlake.sources.csv import read_csv
from ledgerlake.sources.errors import reason
from ledgerlake.sources.files import replace_folder, total_bytes
from ledgerlake.tables import MARKETPLACE_SCHEMAS

log = logging.getLogger(__name__)

# Tables whose text fields may hold quoted line breaks (review messages).
MULTI_LINE_TABLES = frozenset({"mk_order_reviews"})

STATUS_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("output_path", StringType()),
    StructField("rows_processed", LongType()),
    StructField("original_size_mb", DoubleType()),
    StructField("parquet_size_mb", DoubleType()),
    StructField("compression_ratio_percent", DoubleType()),
    StructField("timestamp", TimestampType()),
    StructField("error", StringType()),
])

MB = 1048576


def _round(x: float, digits: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@dataclass
class Conversion:
    """The outcome of converting one file."""

    source_file: str
    output_path: str | None = None
    rows_processed: int | None = None
    original_size_mb: float | None = None
    parquet_size_mb: float | None = None
    compression_ratio_percent: float | None = None
    timestamp: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    error: str | None = None
    null_profile: dict[str, tuple[int, float]] = field(default_factory=dict)

    def row(self) -> tuple:
        return (self.source_file, self.output_path, self.rows_processed, self.original_size_mb,
                self.parquet_size_mb, self.compression_ratio_percent, self.timestamp, self.error)


def table_name_of(source: str) -> str:
    name = posixpath.basename(source.rstrip("/"))
    return name[: -len(".csv")] if name.lower().endswith(".csv") else name


def sniff_line_separator(spark: SparkSession, path: str) -> str:
    """CRLF when the file's first line ends with a carriage return, else LF."""
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return "\r\n" if first and first[0][0].endswith("\r") else "\n"


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Write Snappy Parquet to ``<root>/tables/<name>``; an earlier run is replaced on success."""
    out = f"{root.rstrip('/')}/tables/{name}"
    replace_folder(df.sparkSession, out, df.write.option("compression", "snappy").parquet)
    return out


def convert_table(
    spark: SparkSession,
    source: str,
    out_root: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
    line_sep: str | None = None,
) -> Conversion:
    """Convert one headed CSV file to a Snappy Parquet folder named after the file."""
    table = table_name_of(source)
    result = Conversion(source_file=posixpath.basename(source))
    try:
        original = total_bytes(spark, source)
        schema = schema or MARKETPLACE_SCHEMAS.get(table)
        multi_line = table in MULTI_LINE_TABLES if multi_line is None else multi_line
        if multi_line and line_sep is None:
            line_sep = sniff_line_separator(spark, source)
        df = read_csv(spark, source, schema, multi_line=multi_line, line_sep=line_sep)
        obs = Observation(f"convert_{table}")
        measured = df.observe(
            obs,
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
        )
        out = write_table(measured, out_root, table)
        metrics = obs.get
        rows = int(metrics.pop("__rows"))
        written = total_bytes(spark, out, "*.parquet")
        result.output_path = out
        result.rows_processed = rows
        result.original_size_mb = _round(original / MB, 2)
        result.parquet_size_mb = _round(written / MB, 2)
        result.compression_ratio_percent = (
            _round((1 - written / original) * 100, 1) if original else None
        )
        result.null_profile = {
            c: (int(n), _round(n * 100 / rows, 1)) for c, n in metrics.items() if n and rows
        }
        for c, (n, pct) in result.null_profile.items():
            log.info("%s.%s: %d NULL values (%.1f%%)", table, c, n, pct)
    except Exception as exc:  # report, never raise: the run goes on with other files
        result.error = reason(exc)
    return result


def conversion_report(spark: SparkSession, results: list[Conversion]) -> DataFrame:
    """The status rows of a run as a DataFrame (one small row per file)."""
    return spark.createDataFrame([r.row() for r in results], STATUS_SCHEMA)


def convert_all(
    spark: SparkSession, sources: list[str], out_root: str, concurrency: int = 4, **options
) -> DataFrame:
    """Convert every listed file, continuing past failures; one status row per file.

    Files are independent, so up to ``concurrency`` conversions are submitted
    at once from driver threads; small files then share the cluster instead
    of queueing behind each other. Status rows keep the listed order.
    """
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        results = list(pool.map(lambda s: convert_table(spark, s, out_root, **options), sources))
    return conversion_report(spark, results)
