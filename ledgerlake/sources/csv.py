"""CSV readers for marketplace extracts and sales-line files.

Files are read with declared schemas, so fields bind by position and Spark's parser
turns text into values. Where no quoted field holds a line break, Spark's CSV source
splits files over tasks by itself. Where one may (review messages, descriptions),
``ledgerlake.sources.records`` finds the true ends of records first, so that a large
file is still read by many tasks. ``multi_line=None`` looks which of the two a file needs.
Pass ``line_sep="\\r\\n"`` for CRLF files with such fields: a quoted CRLF then stays in its field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerlake.operators.cleaning import blank_to_null
from ledgerlake.sources.records import breaks_inside_quotes, csv_records
from ledgerlake.tables import STAGING_SCHEMA
from ledgerlake.workspace import checkpoint_root

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
CORRUPT = "_corrupt_record"


OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _parse(
    spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool | None, line_sep: str | None, **mode
) -> DataFrame:
    """Headed CSV files as typed rows."""
    if multi_line is None:
        multi_line = breaks_inside_quotes(spark, path)
    if not multi_line:
        reader = spark.read.options(header=True, **OPTIONS, **mode)
        return (reader.option("lineSep", line_sep) if line_sep else reader).schema(schema).csv(path)
    records = csv_records(spark, path, line_sep or "\n")
    return records.select(F.from_csv("record", schema.toDDL(), OPTIONS | mode).alias("row")).select("row.*")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = False,
    line_sep: str | None = None,
    null_tokens: tuple[str, ...] = (),
) -> DataFrame:
    """Read headed CSV with a declared schema, or infer one (integers widened to long).

    Empty fields are NULL; ``null_tokens`` adds other spellings of NULL
    (such as ``NA``) for text columns. Inferring a schema from a file with quoted
    line breaks takes one task per file.
    """
    if schema is not None:
        df = _parse(spark, path, schema, multi_line, line_sep, mode="FAILFAST")
    else:
        if multi_line is None:
            multi_line = breaks_inside_quotes(spark, path)
        reader = spark.read.options(header=True, inferSchema=True, multiLine=multi_line, mode="FAILFAST", **OPTIONS)
        df = (reader.option("lineSep", line_sep) if line_sep else reader).csv(path)
        df = df.select(*[
            F.col(f"`{f.name}`").cast(LongType()).alias(f.name)
            if isinstance(f.dataType, IntegerType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ])
    df = blank_to_null(df)
    for token in null_tokens:
        df = df.select(*[
            F.when(F.col(f"`{c}`") == token, F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
            if dict(df.dtypes)[c] == "string" else F.col(f"`{c}`")
            for c in df.columns
        ])
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV that any CSV reader takes back as it was.

    Quotes are doubled, blanks kept and times written to the microsecond. NULL is
    an empty field and an empty string ``""``.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_sales_csv(spark: SparkSession, path: str | list[str], multi_line: bool | None = None) -> DataFrame:
    """Load a headed sales-line CSV into the staging types by field position.

    The header line is skipped whatever its names; exactly the empty string
    becomes NULL and nothing is trimmed. A malformed record fails the load. Quoted
    text may hold line breaks; ``multi_line=False`` skips the look for them.
    """
    return read_csv(spark, path, STAGING_SCHEMA, multi_line=multi_line)


def split_malformed(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType = STAGING_SCHEMA,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV continuing past malformed records.

    Returns one row per record: ``status`` 'good' with the typed columns, or
    'bad' with the columns NULL and ``raw_record`` holding the record text.
    A record is bad when its field count differs from the schema or a
    non-empty field does not parse as its type. The parsed frame is
    checkpointed first: Spark refuses a query over only the corrupt-record
    column of a raw CSV scan, and this also pins the parse result.
    """
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    parsed = _parse(
        spark, path, with_corrupt, multi_line, None, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT
    )
    checkpoint_root(spark)
    parsed = parsed.checkpoint(eager=True)
    bad = F.col(CORRUPT).isNotNull()
    cols = [f.name for f in schema.fields]
    typed = blank_to_null(parsed.select(*cols, CORRUPT), [
        f.name for f in schema.fields if f.dataType.typeName() == "string"
    ])
    return typed.select(
        F.when(bad, "bad").otherwise("good").alias("status"),
        *[F.when(~bad, F.col(c)).alias(c) for c in cols],
        F.col(CORRUPT).alias("raw_record"),
    )
