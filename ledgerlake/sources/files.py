"""Files and folders of results, on any storage Spark reads.

Sizes come from Spark's binaryFile source, whose content is never read. Folders
are looked up and put in place through the same Hadoop filesystem layer, one
listing at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """(path, length) of every file under ``path``, recursively; no file content is loaded."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select("path", "length")


def total_bytes(spark: SparkSession, path: str, pattern: str | None = None) -> int:
    """Bytes of all files under ``path`` (0 when nothing matches)."""
    got = list_files(spark, path, pattern).agg(F.sum("length")).first()[0]
    return int(got or 0)


def _storage(spark: SparkSession, path: str):
    """The filesystem that holds ``path``, and the path as that filesystem knows it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file, or a folder that is not empty."""
    storage, where = _storage(spark, path)
    if not storage.exists(where):
        return False
    return storage.getFileStatus(where).isFile() or storage.listStatusIterator(where).hasNext()


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that are not empty, without hidden ones; one listing each."""
    storage, where = _storage(spark, path)
    names = [s.getPath().getName() for s in storage.listStatus(where) if s.isDirectory()]
    shown = sorted(n for n in names if not n.startswith(("_", ".")))
    return [n for n in shown if exists(spark, f"{path.rstrip('/')}/{n}")]


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], object]) -> None:
    """Let ``write`` fill a new folder, and put it at ``path`` only once it has succeeded.

    Until then readers see the earlier result, which a failed write leaves as it
    was. The earlier result is kept beside the new one under a hidden name
    (``_<name>.replaced-...``) for its owner to expire.
    """
    assert_replaceable(spark, path)
    parent, _, name = path.rstrip("/").rpartition("/")
    fresh = f"{parent}/_{name}.new-{uuid.uuid4().hex[:12]}"
    write(fresh)
    storage, target = _storage(spark, path)
    if storage.exists(target):
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        _rename(spark, path, f"{parent}/_{name}.replaced-{stamp}")
    _rename(spark, fresh, path)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    storage, where = _storage(spark, old)
    if not storage.rename(where, _storage(spark, new)[1]):
        raise OSError(f"could not move {old} to {new}")


def assert_replaceable(spark: SparkSession, path: str) -> None:
    """Refuse to replace a folder that holds anything but Spark's own output.

    Jobs that replace an earlier result (conversion reruns, exports, current
    copies) only ever overwrite a folder whose visible files are all the
    ``part-`` files a Spark write produces; a folder with any other file is
    left alone and the job fails instead.
    """
    if not exists(spark, path):
        return
    names = list_files(spark, path).select(F.regexp_extract("path", r"[^/]+$", 0).alias("name"))
    foreign = names.where(~F.col("name").startswith("part-")).limit(3).collect()
    if foreign:
        found = ", ".join(r.name for r in foreign)
        raise ValueError(f"refusing to replace {path}: it holds files no Spark write made ({found})")
