"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks.

Spark cuts a large file into blocks and deals them over tasks. A block may begin inside a
quoted field, which its own text does not tell. So a first pass works out, for each block
and either beginning, whether a quote is open at its end; put in order, these answers give
every block's true beginning. A second pass joins lines into records. The rest of a record
that runs over the end of a block comes from the first pass.

The driver holds one small row per block, and the rests of records that cross one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.workspace import checkpoint_root

#: Most characters of a field that a record may carry over the end of a block.
CARRIED = 1 << 24

_CLOSED = r'"(?:[^"]++|"")*+"'
#: From the start of a field to the line's end: whole fields, then a quote that stays open.
_OPENS = re.compile(rf'(?:(?:{_CLOSED}[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+', re.DOTALL)
_CLOSES = re.compile(r'(?:[^"]++|"")*+"[^,]*+', re.DOTALL)


def quote_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was open before it.

    A quote opens a field only as its first character; anywhere else it is text.
    """
    if '"' not in line:
        return inside
    if inside:
        closing = _CLOSES.match(line)
        if closing is None:
            return True
        line = line[closing.end() + 1 :]
    return _OPENS.fullmatch(line) is not None


@dataclass
class _Block:
    """What the lines of one block tell about its end, for either beginning."""

    file: int
    start: int
    outside: bool = False
    inside: bool = True
    rest: list[str] | None = field(default_factory=list)
    closed: bool = False
    carried: int = 0

    def add(self, lines: pd.Series, separator: str) -> None:
        for line in lines:
            self.outside = quote_open(line, self.outside)
            self.inside = quote_open(line, self.inside)
            if not self.closed and self.rest is not None:
                self.rest.append(line)
                self.carried += len(line) + len(separator)
                self.closed = not self.inside
                if self.carried > CARRIED:
                    self.rest = None

    def row(self, separator: str) -> tuple:
        rest = separator.join(self.rest) if self.rest is not None else None
        return self.file, self.start, self.outside, self.inside, self.closed, rest


_COLUMNS = ["file", "start", "outside", "inside", "closed", "rest"]
_BLOCKS = "file long, start long, outside boolean, inside boolean, closed boolean, rest string"


def _survey(separator: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = None
        for batch in batches:
            for (file, start), rows in batch.groupby(["file", "start"], sort=False):
                if block is None or (block.file, block.start) != (file, start):
                    if block:
                        yield pd.DataFrame([block.row(separator)], columns=_COLUMNS)
                    block = _Block(file, start)
                block.add(rows["line"], separator)
        if block:
            yield pd.DataFrame([block.row(separator)], columns=_COLUMNS)

    return run


def _join_lines(separator: str, begun_inside, rests):
    """Lines to records; a block's first record may have begun earlier, its last may end later."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, inside, skipping, header, parts = None, False, False, False, []
        for batch in batches:
            records = []
            for key, rows in batch.groupby(["file", "start"], sort=False):
                if key != here:
                    if parts:
                        records.append(separator.join([*parts, *rests.value.get(here, [])]))
                    here, header, parts = key, key[1] == 0, []
                    inside = skipping = key in begun_inside.value
                for line in rows["line"]:
                    inside = quote_open(line, inside)
                    if not skipping:
                        parts.append(line)
                    if not inside:
                        if parts and not header:
                            records.append(separator.join(parts))
                        skipping, header, parts = False, False, []
            yield pd.DataFrame({"record": records}, dtype=object)
        if parts:
            yield pd.DataFrame({"record": [separator.join([*parts, *rests.value.get(here, [])])]}, dtype=object)

    return run


def _lines(spark: SparkSession, path: str | list[str], separator: str) -> DataFrame:
    return spark.read.option("lineSep", separator).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def breaks_inside_quotes(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether any line holds an odd number of quotes, as lines of a broken record do."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return not spark.read.option("lineSep", "\n").text(path).where(quotes % 2 == 1).isEmpty()


def csv_records(spark: SparkSession, path: str | list[str], line_sep: str = "\n") -> DataFrame:
    """One row per record of headed CSV files, as text without its line end (``record``).

    Line breaks inside quotes stay as they are. Headers and blank lines are left out.
    A quote that never closes takes the rest of its file, as in any CSV reader; the read
    fails when such a field runs on for more than 16 million characters into a block.
    """
    lines = _lines(spark, path, line_sep)
    checkpoint_root(spark)
    blocks = lines.mapInPandas(_survey(line_sep), _BLOCKS).checkpoint()
    owners: dict[tuple[int, int], tuple[int, int]] = {}  # blocks begun inside a record, and where it began
    inside, last = False, None
    for block in blocks.drop("rest").orderBy("file", "start").collect():
        key = (block["file"], block["start"])
        inside = inside and last[0] == key[0]
        if inside:
            owners[key] = last
        if not inside or block["closed"]:
            last = key
        inside = block["inside"] if inside else block["outside"]
    rests: dict[tuple[int, int], list[str]] = {}
    if owners:
        crossing = spark.createDataFrame(list(owners), "file long, start long")
        for row in blocks.join(F.broadcast(crossing), ["file", "start"]).orderBy("file", "start").collect():
            if row["rest"] is None:
                raise ValueError(f"a quoted field runs on for over {CARRIED} characters: is a quote left open?")
            rests.setdefault(owners[row["file"], row["start"]], []).append(row["rest"])
    context = spark.sparkContext
    joined = lines.mapInPandas(
        _join_lines(line_sep, context.broadcast(frozenset(owners)), context.broadcast(rests)), "record string"
    )
    return joined.where(F.trim("record") != "")
