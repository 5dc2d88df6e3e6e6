"""The retail warehouse: staging lines -> cleaned layer -> star schema, with checks.

Layers are immutable: cleaning writes a new table and the raw staging table
is never changed. Each layer is written as a new Parquet version under the
warehouse root, checked, and only then registered in the catalog as
``<namespace>.<table>`` (namespaces ``staging`` and ``analytics``).
Re-running a build registers a new version of every layer.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlake.operators import dimensions as dims
from ledgerlake.operators import quality
from ledgerlake.operators.cleaning import clean_sales, drop_keyless, flag_returns
from ledgerlake.sources.catalog import drop_definition
from ledgerlake.sources.csv import read_sales_csv
from ledgerlake.sources.errors import reason
from ledgerlake.sources.files import exists
from ledgerlake.tables import (
    ALL_SCHEMAS,
    MARKETPLACE_TABLES,
    SALES_TABLE,
    STAGING_SCHEMA,
    read_sales,
    read_table,
)
from ledgerlake.workspace import fresh_dir

NAMESPACES = ("staging", "analytics", "utils")
FACTS = "fact_sales"
#: The name under which a whole build's facts are recorded.
BUILT = "whole build"

# Declared column types of the star schema.
STAR_SCHEMAS = {
    "dim_date": StructType([
        StructField("date_key", IntegerType()), StructField("invoice_date", DateType()),
        StructField("day", IntegerType()), StructField("month", IntegerType()),
        StructField("year", IntegerType()), StructField("quarter", IntegerType()),
        StructField("day_of_week", IntegerType()), StructField("is_weekend", BooleanType()),
    ]),
    "dim_product": StructType([
        StructField("stock_code", StringType()), StructField("description", StringType()),
    ]),
    "dim_customer": StructType([
        StructField("customer_id", DecimalType(10, 1)), StructField("country", StringType()),
    ]),
    "dim_invoice": StructType([
        StructField("invoice_number", StringType()), StructField("customer_id", DecimalType(10, 1)),
        StructField("invoice_date", DateType()), StructField("country", StringType()),
    ]),
    "fact_sales": StructType([
        StructField("sales_id", LongType()), StructField("invoice_number", StringType()),
        StructField("stock_code", StringType()), StructField("customer_id", DecimalType(10, 1)),
        StructField("date_key", IntegerType()), StructField("quantity", IntegerType()),
        StructField("unit_price", DecimalType(10, 2)), StructField("line_total", DecimalType(10, 2)),
    ]),
}


log = logging.getLogger(__name__)


def _plain(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _stamp() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """A warehouse root: versioned Parquet folders per table, registered in the catalog.

    Every save writes a new version folder ``<root>/<namespace>/<table>/v...``,
    checks what was written, and only then points the catalog table at it, in one
    step: at any moment readers find either the earlier version or the new one.
    Earlier versions stay on storage for their owner to expire.

    Facts arrive batch by batch, so ``analytics.fact_sales`` is a view of a table with
    one partition per batch. Adding a partition publishes all facts of a batch at once
    and records its name; a batch that is stopped before leaves no trace for readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def new_version(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}/v{_stamp()}"

    def location(self, namespace: str, table: str) -> str | None:
        """Folder of the registered version of ``namespace.table`` if it lies under this root."""
        name = f"{namespace}.{table}"
        if not self.spark.catalog.tableExists(name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(
            F.col("col_name") == "Location").collect()
        where = rows[0]["data_type"] if rows else None
        if where and _plain(where).startswith(_plain(self.root) + "/"):
            return where
        return None

    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.root}/{ns}'")

    def register(self, namespace: str, table: str, path: str) -> DataFrame:
        """Point ``namespace.table`` at ``path``, in one step if the table has these columns already."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        name = f"{namespace}.{table}"
        if self._holds(name, self.spark.read.parquet(path).schema):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            drop_definition(self.spark, name)
            self.spark.catalog.createTable(name, path=path, source="parquet")
        return self.spark.table(name)

    def _holds(self, name: str, schema: StructType) -> bool:
        """Whether an external table of this name has exactly the columns of ``schema``."""
        catalog = self.spark.catalog
        if not catalog.tableExists(name) or catalog.getTable(name).tableType != "EXTERNAL":
            return False
        return [(c.name, c.dataType) for c in self.spark.table(name).schema] == [(c.name, c.dataType) for c in schema]

    def write(self, namespace: str, table: str, df: DataFrame, check=None) -> str:
        """Write a new version of a table and run ``check`` on it; readers don't see it yet."""
        path = self.new_version(namespace, table)
        df.write.mode("errorifexists").parquet(path)
        if check is not None:
            check(self.spark.read.parquet(path))
        return path

    def save(self, namespace: str, table: str, df: DataFrame, check=None) -> DataFrame:
        """Write a new version of a layer, run ``check`` on it, then register it."""
        return self.register(namespace, table, self.write(namespace, table, df, check))

    def create(self) -> None:
        """The namespaces plus empty typed staging and star tables."""
        self.create_namespaces()
        self.save("staging", "sales_lines", self.spark.createDataFrame([], STAGING_SCHEMA))
        for name, schema in STAR_SCHEMAS.items():
            if name != FACTS:
                self.save("analytics", name, self.spark.createDataFrame([], schema))
        self.replace_facts({})

    def facts_table(self) -> str | None:
        """The partitioned table behind ``analytics.fact_sales``, if the view is this warehouse's."""
        name = f"analytics.{FACTS}"
        if not self.spark.catalog.tableExists(name) or self.spark.catalog.getTable(name).tableType != "VIEW":
            return None
        known = dict(map(tuple, self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()))
        return known.get("facts_table") if known.get("warehouse") == self.root else None

    def replace_facts(self, batches: dict[str, str]) -> DataFrame:
        """Let the facts consist of these written batches (name to folder), in one step."""
        self.spark.sql("CREATE DATABASE IF NOT EXISTS analytics")
        view, table = f"analytics.{FACTS}", f"analytics.{FACTS}_v{_stamp().replace('-', '_')}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STAR_SCHEMAS[FACTS])
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}, batch string) USING parquet PARTITIONED BY (batch) "
            f"LOCATION '{self.root}/analytics/{FACTS}/{table.rpartition('.')[2]}'"
        )
        for batch, path in batches.items():
            self._add_partition(table, batch, path)
        if self.spark.catalog.tableExists(view) and self.spark.catalog.getTable(view).tableType != "VIEW":
            drop_definition(self.spark, view)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('facts_table' = '{table}', 'warehouse' = '{self.root}') "
            f"AS SELECT {', '.join(STAR_SCHEMAS[FACTS].names)} FROM {table}"
        )
        return self.spark.table(view)

    def add_facts(self, batch: str, path: str) -> DataFrame:
        """Publish a written batch of facts and record its name; a name that is taken is refused."""
        if (table := self.facts_table()) is None:
            return self.replace_facts({batch: path})
        self._add_partition(table, batch, path)
        return self.spark.table(f"analytics.{FACTS}")

    def _add_partition(self, table: str, batch: str, path: str) -> None:
        name = batch.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"ALTER TABLE {table} ADD PARTITION (batch = '{name}') LOCATION '{path}'")
        self.spark.catalog.refreshTable(table)

    def has_batch(self, batch: str) -> bool:
        """Whether a batch of this name has been loaded."""
        if (table := self.facts_table()) is None:
            return False
        name = batch.replace("\\", "\\\\").replace("'", "\\'")
        return not self.spark.sql(f"SHOW PARTITIONS {table} PARTITION (batch = '{name}')").isEmpty()


@dataclass
class Star:
    """The star schema over cleaned lines, as lazy DataFrames."""

    clean: DataFrame
    dim_date: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_invoice: DataFrame
    fact_sales: DataFrame

    @classmethod
    def from_raw(cls, raw: DataFrame, with_ids: bool = True) -> "Star":
        clean = clean_sales(raw)
        fact = dims.fact_sales(clean) if with_ids else dims.fact_lines(clean)
        return cls(
            clean=clean,
            dim_date=dims.dim_date(clean),
            dim_product=dims.dim_product(clean),
            dim_customer=dims.dim_customer(clean),
            dim_invoice=dims.dim_invoice(clean),
            fact_sales=fact,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dim_date, "dim_product": self.dim_product,
            "dim_customer": self.dim_customer, "dim_invoice": self.dim_invoice,
            "fact_sales": self.fact_sales,
        }


# Primary and unique keys of the star.
STAR_KEYS = (
    ("dim_date", "date_key"), ("dim_date", "invoice_date"), ("dim_product", "stock_code"),
    ("dim_customer", "customer_id"), ("dim_invoice", "invoice_number"), ("fact_sales", "sales_id"),
)

# Foreign keys: (child table, child column, parent table, parent column).
STAR_FOREIGN_KEYS = (
    ("dim_invoice", "customer_id", "dim_customer", "customer_id"),
    ("dim_invoice", "invoice_date", "dim_date", "invoice_date"),
    ("fact_sales", "invoice_number", "dim_invoice", "invoice_number"),
    ("fact_sales", "stock_code", "dim_product", "stock_code"),
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "date_key", "dim_date", "date_key"),
)


def star_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated or NULL values of every primary and unique key of the star."""
    return reduce(DataFrame.unionByName, [
        quality.key_violations(t, tables[t], k) for t, k in STAR_KEYS if t in tables
    ])


def star_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of child rows whose non-NULL foreign key has no parent, per foreign key."""
    return reduce(DataFrame.unionByName, [
        quality.foreign_key_violations(c, tables[c], cc, p, tables[p], pc)
        for c, cc, p, pc in STAR_FOREIGN_KEYS
    ])


def no_key_violations(tables: dict[str, DataFrame]) -> None:
    """Raise when any table of ``tables`` breaks one of its star keys."""
    bad = star_key_violations(tables).limit(5).collect()
    if bad:
        raise ValueError(f"star key violations: {bad}")


# --------------------------------------------------------------------------
# Incremental loads
# --------------------------------------------------------------------------

def write_facts(wh: Warehouse, batch_clean: DataFrame, dimensions: dict[str, DataFrame] | None = None) -> str:
    """Write a batch's facts aside, with ids above all present ones, and check them.

    Foreign keys are checked if ``dimensions`` are given. Returns the folder to publish.
    """
    known = wh.spark.table(wh.facts_table()) if wh.facts_table() else None
    top = 0 if known is None else known.agg(F.max("sales_id")).first()[0] or 0

    def check(batch: DataFrame) -> None:
        quality.assert_gapless(batch, "sales_id", top + 1)
        if dimensions is not None:
            no_orphans(FACTS, batch, dimensions)

    return wh.write("analytics", FACTS, dims.fact_sales(batch_clean, start=top + 1), check)


def load_fact(wh: Warehouse, batch_clean: DataFrame, name: str | None = None) -> DataFrame:
    """Load a batch of cleaned lines into analytics.fact_sales and return the fact.

    The first load starts the fact; later loads add to it, numbering the new rows from
    the existing maximum id + 1 without rewriting earlier rows.
    """
    return wh.add_facts(name or uuid.uuid4().hex, write_facts(wh, batch_clean))


def no_orphans(child: str, rows: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Raise when a non-NULL foreign key of ``rows`` has no row in its parent table."""
    for table, column, parent, key in STAR_FOREIGN_KEYS:
        if table == child:
            found = quality.foreign_key_violations(table, rows, column, parent, tables[parent], key).first()
            if found["violations"]:
                raise ValueError(f"{table}.{column}: {found['violations']} rows have no {parent} row")


def _kept_state(wh: Warehouse, table: str, seen_at: str) -> DataFrame | None:
    """What earlier loads know of a dimension: its state table, or else the dimension
    itself, whose attributes then count as older than any dated line."""
    if (path := wh.location("analytics", f"{table}_state")) is not None:
        return wh.spark.read.parquet(path)
    if (path := wh.location("analytics", table)) is not None:
        return wh.spark.read.parquet(path).withColumn(seen_at, F.lit(None).cast("timestamp_ntz"))
    return None


def _unique(table: str):
    """A check that a written dimension keeps its keys."""
    return lambda written: no_key_violations({table: written})


def _write_resolved(wh: Warehouse, table: str, state: DataFrame, columns: list[str]) -> dict[str, str]:
    """Write a dimension and the state it comes from."""
    kept = wh.write("analytics", f"{table}_state", state)
    rows = wh.spark.read.parquet(kept).select(columns)
    return {f"{table}_state": kept, table: wh.write("analytics", table, rows, _unique(table))}


def write_customers(wh: Warehouse, batch_clean: DataFrame) -> dict[str, str]:
    """The customer dimension with a batch merged in: new customers, changed countries.

    A companion table keeps when each country was last seen, so merging batches equals
    resolving all their lines at once.
    """
    old = _kept_state(wh, "dim_customer", "country_seen_at")
    state = dims.customer_country_state(batch_clean) if old is None else dims.merge_customer_state(old, batch_clean)
    return _write_resolved(wh, "dim_customer", state, ["customer_id", "country"])


def write_products(wh: Warehouse, batch_clean: DataFrame) -> dict[str, str]:
    """The product dimension with a batch merged in: new codes, changed descriptions."""
    old = _kept_state(wh, "dim_product", "description_seen_at")
    state = dims.product_state(batch_clean) if old is None else dims.merge_product_state(old, batch_clean)
    return _write_resolved(wh, "dim_product", state, ["stock_code", "description"])


def write_invoices(wh: Warehouse, batch_clean: DataFrame) -> dict[str, str]:
    """The invoice dimension with a batch merged in."""
    path = wh.location("analytics", "dim_invoice")
    rows = dims.dim_invoice(batch_clean) if path is None else dims.merge_invoices(
        wh.spark.read.parquet(path), batch_clean)
    return {"dim_invoice": wh.write("analytics", "dim_invoice", rows, _unique("dim_invoice"))}


def write_dates(wh: Warehouse, batch_clean: DataFrame) -> dict[str, str]:
    """The date dimension with a batch's new sale dates."""
    path, rows = wh.location("analytics", "dim_date"), dims.dim_date(batch_clean)
    if path is not None:
        rows = wh.spark.read.parquet(path).unionByName(rows).distinct()
    return {"dim_date": wh.write("analytics", "dim_date", rows, _unique("dim_date"))}


def upsert_customers(wh: Warehouse, batch_clean: DataFrame) -> DataFrame:
    """Merge a batch into analytics.dim_customer: insert new customers, update changed countries."""
    for table, path in write_customers(wh, batch_clean).items():
        wh.register("analytics", table, path)
    return wh.spark.table("analytics.dim_customer")


def load_batch(
    wh: Warehouse, batch_clean: DataFrame, name: str | None = None, after_step: Callable[[str], None] = log.info
) -> bool:
    """Load a batch of cleaned lines into the whole star; True unless ``name`` was loaded before.

    New versions of the dimensions and the new facts are written aside and checked. Only
    then are the dimensions switched, each in one step, and last the facts, together with
    the batch's name. So a load that stops anywhere can be repeated: the dimensions take
    the same lines twice without a change, and the facts appear once. The result equals
    building the star from all batches together, but for the order of fact ids.

    ``after_step`` is told of every step that is done; what it raises stops the load.
    Batches are loaded one at a time. Without a name, a batch counts as new.
    """
    if name is not None and wh.has_batch(name):
        return False
    written: dict[str, str] = {}
    for write in (write_dates, write_products, write_customers, write_invoices):
        written |= write(wh, batch_clean)
    after_step("dimensions written")
    dimensions = {t: wh.spark.read.parquet(path) for t, path in written.items()}
    facts = write_facts(wh, batch_clean, dimensions)
    after_step("facts written")
    for table, path in written.items():
        wh.register("analytics", table, path)
    wh.add_facts(name or uuid.uuid4().hex, facts)
    after_step("batch published")
    return True


def rejection() -> Column:
    """Why a raw sales line can't become a fact: the first reason that applies, or NULL."""
    total = F.abs(F.col("quantity").cast("decimal(10,0)") * F.col("price"))
    return (
        F.when(F.col("invoice").isNull() & F.col("stock_code").isNull(), "no keys")
        .when(F.col("price") <= 0, "price not positive")
        .when(F.col("customer_id").isNull(), "no customer")
        .when(F.col("invoice_date").isNull(), "no date")
        .when(total >= dims.LINE_TOTAL_LIMIT, "total too large")
    )


def load_fact_with_rejects(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Load the fact from raw lines, and set every line that can't be loaded aside with its reason.

    Facts and ``staging.rejected_lines``, which is returned, add up to the raw lines.
    """
    judged = raw.withColumn("reason", rejection())
    facts = wh.write("analytics", FACTS, dims.fact_sales(clean_sales(judged.where("reason IS NULL"))), _numbered)
    rejected = wh.save("staging", "rejected_lines", judged.where("reason IS NOT NULL"))
    wh.replace_facts({BUILT: facts})
    return rejected


def described_facts(spark: SparkSession) -> DataFrame:
    """Every fact with its date, description and countries from the dimensions (NULL keys stay)."""
    invoices = spark.table("analytics.dim_invoice").select("invoice_number", F.col("country").alias("invoice_country"))
    customers = spark.table("analytics.dim_customer").select("customer_id", F.col("country").alias("customer_country"))
    return (
        spark.table("analytics.fact_sales")
        .join(invoices, "invoice_number", "left")
        .join(spark.table("analytics.dim_product"), "stock_code", "left")
        .join(customers, "customer_id", "left")
        .join(spark.table("analytics.dim_date").select("date_key", "invoice_date"), "date_key", "left")
        .select("sales_id", "invoice_number", "invoice_country", "stock_code", "description", "customer_id",
                "customer_country", "date_key", "invoice_date", "quantity", "unit_price", "line_total")
    )


# --------------------------------------------------------------------------
# The whole build: file -> staging -> cleaned -> dimensions -> fact
# --------------------------------------------------------------------------

BUILD_STEPS = ("Data Ingestion", "Data Cleaning", "Dimension Loading", "Fact Table Loading")

BUILD_STATUS_SCHEMA = StructType([
    StructField("step", StringType()),
    StructField("status", StringType()),
    StructField("records", LongType()),
])


def create_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Namespaces staging, analytics and utils, with empty typed tables."""
    wh = Warehouse(spark, root)
    wh.create()
    return wh


def _not_empty(lines: DataFrame) -> None:
    if lines.isEmpty():
        raise ValueError("the file holds no sales lines")


def _has_keys(lines: DataFrame) -> None:
    """Raise when a line has neither invoice nor stock code."""
    if not lines.where("invoice IS NULL AND stock_code IS NULL").isEmpty():
        raise ValueError("cleaned lines without any key")


def _numbered(facts: DataFrame) -> None:
    """Raise when the ids of a whole fact have gaps or repeats."""
    quality.assert_gapless(facts, "sales_id", 1)


def _obeys_cleaning(lines: DataFrame) -> None:
    """Raise when a cleaned line breaks a cleaning rule: keys, quantities and prices."""
    _has_keys(lines)
    if not lines.where("quantity < 0 OR price <= 0").isEmpty():
        raise ValueError("cleaned lines with a negative quantity or a price that is not positive")


def _counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """The rows, and their number once they have been written: no later job reads them to count."""
    written = Observation()
    return rows.observe(written, F.count(F.lit(1)).alias("rows")), written


def build_warehouse(
    spark: SparkSession, source: str | list[str], root: str, clean: bool = True, multi_line: bool | None = None
) -> DataFrame:
    """Ingest a sales-line CSV and build the star, stopping at the first failed step.

    Returns one (step, status, records) row per step: 'success' with the
    rows written, 'failed', or 'skipped' after a failure. Every layer is
    written as a new version, checked and then registered; a rerun registers
    new versions of all layers.
    ``clean=False`` keeps the raw signs: the cleaned layer is then a copy of
    staging without keyless lines, so returns stay negative in the fact.
    Quoted text may hold line breaks; ``multi_line=False`` skips the look for them.
    Every run is added to the log that ``run_log`` reads, with the reason of a failed step.
    """
    wh = Warehouse(spark, root)
    wh.create_namespaces()

    def ingest() -> int:
        lines, written = _counted(read_sales_csv(spark, source, multi_line=multi_line))
        wh.save("staging", "sales_lines", lines, check=_not_empty)
        return written.get["rows"]

    def cleaning() -> int:
        lines = spark.table("staging.sales_lines")
        layer, written = _counted(clean_sales(lines) if clean else drop_keyless(lines))
        wh.save("staging", "sales_clean", layer, check=_obeys_cleaning if clean else _has_keys)
        return written.get["rows"]

    def dimensions() -> int:
        cleaned = spark.table("staging.sales_clean")

        def simple(name: str, rows: DataFrame) -> dict[str, str]:
            return {name: wh.write("analytics", name, rows, _unique(name))}

        builds = (
            lambda: simple("dim_date", dims.dim_date(cleaned)),
            lambda: simple("dim_invoice", dims.dim_invoice(cleaned)),
            lambda: _write_resolved(wh, "dim_product", dims.product_state(cleaned), ["stock_code", "description"]),
            lambda: _write_resolved(wh, "dim_customer", dims.customer_country_state(cleaned), ["customer_id", "country"]),
        )
        # The four dimensions are independent jobs; submit them together.
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            written = {table: path for build in pool.map(lambda build: build(), builds) for table, path in build.items()}
        saved = {table: wh.register("analytics", table, path) for table, path in written.items()}
        return sum(rows.count() for table, rows in saved.items() if table in STAR_SCHEMAS)

    def fact() -> int:
        built, written = _counted(dims.fact_sales(spark.table("staging.sales_clean")))
        wh.replace_facts({BUILT: wh.write("analytics", FACTS, built, _numbered)})
        return written.get["rows"]

    entries, failed = [], False
    for step, run in zip(BUILD_STEPS, (ingest, cleaning, dimensions, fact)):
        status, records, error = "skipped", None, None
        if not failed:
            try:
                status, records = "success", int(run())
            except Exception as exc:  # the step's failure is the reported status
                status, error, failed = "failed", reason(exc), True
                log.error("%s failed: %s", step, error)
        entries.append((step, status, records, error, dt.datetime.now(dt.timezone.utc)))
    _append_log(spark, f"{wh.root}/run_log", entries)
    return spark.createDataFrame([e[:3] for e in entries], BUILD_STATUS_SCHEMA)


RUN_LOG_SCHEMA = "run_number int, step string, status string, records long, error string, logged_at timestamp"


def _append_log(spark: SparkSession, path: str, entries: list[tuple]) -> None:
    """Add a run to the log under the next number; earlier runs stay as they are."""
    earlier = run_log(spark, path.rpartition("/")[0]).agg(F.max("run_number")).first()[0] or 0
    rows = [(earlier + 1, *entry) for entry in entries]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """Every step of every build of the warehouse under ``root``, with the reason of a failure."""
    path = f"{root.rstrip('/')}/run_log"
    if not exists(spark, path):
        return spark.createDataFrame([], RUN_LOG_SCHEMA)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


# --------------------------------------------------------------------------
# Entry points over a folder of tables
# --------------------------------------------------------------------------

def _warehouse(spark: SparkSession) -> Warehouse:
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    wh.create_namespaces()
    return wh


def clean_sales_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw lines into a new staging layer; the raw table is untouched."""
    return _warehouse(spark).save("staging", "sales_clean", clean_sales(read_sales(spark, root)))


def flag_sales_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return flag_returns(read_sales(spark, root))


def customer_country_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return dims.customer_country_pairs(clean_sales(read_sales(spark, root)))


def _save_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    star = Star.from_raw(read_sales(spark, root), with_ids=False)
    return _warehouse(spark).save(
        "analytics", name, getattr(star, name), check=_unique(name)
    )


def dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return _save_dimension(spark, root, "dim_customer")


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return _save_dimension(spark, root, "dim_date")


def dim_product_job(spark: SparkSession, root: str) -> DataFrame:
    return _save_dimension(spark, root, "dim_product")


def dim_invoice_job(spark: SparkSession, root: str) -> DataFrame:
    return _save_dimension(spark, root, "dim_invoice")


def fact_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales fact with gapless ids and register analytics.fact_sales."""
    fact = dims.fact_sales(clean_sales(read_sales(spark, root)))
    wh = _warehouse(spark)
    return wh.replace_facts({BUILT: wh.write("analytics", FACTS, fact, _numbered)})


def load_fact_with_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return load_fact_with_rejects(_warehouse(spark), read_sales(spark, root))


def orphan_fact_check_job(spark: SparkSession, root: str) -> DataFrame:
    star = Star.from_raw(read_sales(spark, root), with_ids=False)
    return quality.orphan_facts(star.fact_sales, star.dim_customer)


def reconcile_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging and fact row counts; raises when the fact holds more rows."""
    raw = read_sales(spark, root)
    counts = quality.reconcile_counts(raw, dims.fact_lines(clean_sales(raw)))
    return quality.assert_reconciled(counts)


def _written_star(spark: SparkSession, root: str, with_ids: bool) -> dict[str, DataFrame]:
    """The star built once and read back, so that checks never return to the raw lines."""
    folder = fresh_dir(spark, "star")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    tables = Star.from_raw(read_sales(spark, root), with_ids=with_ids).tables()
    # Independent jobs; submit them together.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return dict(zip(tables, pool.map(written, tables, tables.values()), strict=True))


def star_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return star_key_violations(_written_star(spark, root, with_ids=True))


def star_foreign_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return star_foreign_key_violations(_written_star(spark, root, with_ids=False))


def staging_type_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.type_violations(read_sales(spark, root))


def staging_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.staging_quality_report(read_sales(spark, root))


def negative_values_check_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_values(read_sales(spark, root))


def null_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_keys(read_sales(spark, root))


def _input_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in (*MARKETPLACE_TABLES, SALES_TABLE)}


def null_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(_input_tables(spark, root))


def table_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_profile(_input_tables(spark, root))


# --------------------------------------------------------------------------
# Expected results stated as SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_CLEAN_SQL = """(SELECT invoice, stock_code, description, ABS(quantity) AS quantity, invoice_date,
        price, customer_id, country FROM retail_sales_raw
 WHERE NOT (invoice IS NULL AND stock_code IS NULL) AND (price IS NULL OR price > 0))"""

CLEAN_SALES_LINES_SQL = f"SELECT * FROM {_CLEAN_SQL} c"

FLAG_SALES_RETURNS_SQL = """
SELECT *, quantity < 0 AS is_return, price < 0 AS is_refund FROM retail_sales_raw
"""

CUSTOMER_COUNTRY_PAIRS_SQL = f"""
SELECT DISTINCT customer_id, country FROM {_CLEAN_SQL} c WHERE customer_id IS NOT NULL
"""

DIM_CUSTOMER_SQL = f"""
SELECT customer_id,
       arg_max(country, (invoice_date, country)) FILTER (WHERE country IS NOT NULL) AS country
FROM (SELECT customer_id, country,
             COALESCE(invoice_date, TIMESTAMP '0001-01-01') AS invoice_date
      FROM {_CLEAN_SQL} c WHERE customer_id IS NOT NULL) x
GROUP BY customer_id
"""

DIM_DATE_SQL = f"""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS invoice_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM {_CLEAN_SQL} c
      WHERE invoice_date IS NOT NULL) x
"""

DIM_PRODUCT_SQL = f"""
SELECT stock_code,
       arg_max(description, (invoice_date, description))
         FILTER (WHERE description IS NOT NULL) AS description
FROM (SELECT stock_code, description,
             COALESCE(invoice_date, TIMESTAMP '0001-01-01') AS invoice_date
      FROM {_CLEAN_SQL} c WHERE stock_code IS NOT NULL) x
GROUP BY stock_code
"""

DIM_INVOICE_SQL = f"""
SELECT invoice AS invoice_number, s.customer_id, s.d AS invoice_date, s.country
FROM (SELECT invoice,
             arg_min({{'d': d, 'customer_id': customer_id, 'country': country}},
                     (d IS NOT NULL, COALESCE(d, DATE '0001-01-01'),
                      customer_id IS NOT NULL, COALESCE(customer_id, 0),
                      country IS NOT NULL, COALESCE(country, ''))) AS s
      FROM (SELECT invoice, CAST(invoice_date AS DATE) AS d, customer_id, country
            FROM {_CLEAN_SQL} c WHERE invoice IS NOT NULL) x
      GROUP BY invoice) y
"""

FACT_SALES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY date_key NULLS FIRST, invoice_number NULLS FIRST,
         stock_code NULLS FIRST, customer_id NULLS FIRST, quantity NULLS FIRST,
         unit_price NULLS FIRST) AS BIGINT) AS sales_id,
       invoice_number, stock_code, customer_id, date_key, quantity, unit_price, line_total
FROM (SELECT invoice AS invoice_number, stock_code, customer_id,
             CAST(strftime(invoice_date, '%Y%m%d') AS INTEGER) AS date_key, quantity,
             price AS unit_price, CAST(quantity * price AS DECIMAL(10,2)) AS line_total
      FROM {_CLEAN_SQL} c WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL) x
"""

NEGATIVE_VALUES_CHECK_SQL = """
SELECT COUNT(*) FILTER (WHERE price < 0) AS negative_prices,
       COUNT(*) FILTER (WHERE quantity < 0) AS negative_quantities
FROM retail_sales_raw
"""

NULL_KEY_CHECK_SQL = """
SELECT COUNT(*) FILTER (WHERE invoice IS NULL OR stock_code IS NULL) AS null_key_rows
FROM retail_sales_raw
"""

STAGING_TYPE_VIOLATIONS_SQL = """
SELECT 'invoice' AS column_name, 'too_long' AS violation,
       COUNT(*) FILTER (WHERE length(invoice) > 20) AS violating_rows FROM retail_sales_raw
UNION ALL SELECT 'stock_code', 'too_long', COUNT(*) FILTER (WHERE length(stock_code) > 20)
FROM retail_sales_raw
UNION ALL SELECT 'country', 'too_long', COUNT(*) FILTER (WHERE length(country) > 100)
FROM retail_sales_raw
UNION ALL SELECT 'line_total', 'overflow',
       COUNT(*) FILTER (WHERE abs(quantity * price) >= 100000000) FROM retail_sales_raw
"""

STAGING_QUALITY_REPORT_SQL = """
WITH s AS (SELECT
  COUNT(*) AS total_rows,
  COUNT(*) FILTER (WHERE price < 0) AS negative_prices,
  COUNT(*) FILTER (WHERE price = 0) AS zero_prices,
  COUNT(*) FILTER (WHERE price IS NULL) AS null_prices,
  COUNT(*) FILTER (WHERE quantity < 0) AS negative_quantities,
  COUNT(*) FILTER (WHERE invoice IS NULL OR stock_code IS NULL) AS null_key_rows,
  COUNT(*) FILTER (WHERE invoice IS NULL AND stock_code IS NULL) AS keyless_rows,
  COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
  COUNT(*) FILTER (WHERE length(invoice) > 20 OR length(stock_code) > 20
                   OR length(country) > 100) AS too_long_values,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM retail_sales_raw) d) AS duplicate_rows
FROM retail_sales_raw)
SELECT check_name, CAST(value AS BIGINT) AS value FROM (
  UNPIVOT s ON total_rows, negative_prices, zero_prices, null_prices, negative_quantities,
    null_key_rows, keyless_rows, null_customer_rows, too_long_values, duplicate_rows
  INTO NAME check_name VALUE value) u
"""

RECONCILE_ROW_COUNTS_SQL = f"""
SELECT 'staging' AS table_name, COUNT(*) AS row_count FROM retail_sales_raw
UNION ALL SELECT 'fact_sales', COUNT(*) FROM {_CLEAN_SQL} c
WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
"""

ORPHAN_FACT_CHECK_SQL = f"""
WITH fact AS (SELECT customer_id FROM {_CLEAN_SQL} c
              WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
     dim AS (SELECT DISTINCT customer_id FROM {_CLEAN_SQL} c WHERE customer_id IS NOT NULL)
SELECT COUNT(*) AS orphan_count, COUNT(*) = 0 AS passed
FROM fact WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim)
"""


def _null_profile_sql() -> str:
    parts = []
    for table, schema in ALL_SCHEMAS.items():
        for field in schema.fields:
            c = field.name
            missing = f"{c} IS NULL" + (f" OR isnan({c})" if field.dataType.typeName() == "double" else "")
            n = f"COUNT(*) FILTER (WHERE {missing})"
            pct = f"CAST((2 * {n} * 1000 + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 10"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS null_count, "
                f"CASE WHEN COUNT(*) > 0 THEN {pct} END AS null_percent FROM {table}"
            )
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) p WHERE null_count > 0"


def _table_profile_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, COUNT(*) AS row_count, "
        f"CAST({len(schema.fields)} AS INTEGER) AS column_count, "
        f"[{', '.join(repr(f.name) for f in schema.fields)}] AS column_names FROM {table}"
        for table, schema in ALL_SCHEMAS.items()
    )


NULL_PROFILE_SQL = _null_profile_sql()
TABLE_PROFILE_SQL = _table_profile_sql()
