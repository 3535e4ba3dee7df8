"""Stored layers: tables that are replaced in one step, with schema rules, scans and ad hoc SQL.

A table is a folder that keeps every version of its rows. A write puts its rows into a folder of its
own beside the older ones; an empty marker file, made once all rows are there, then makes it the
current version. So a reader finds one whole table at any moment, old or new, a write that fails
changes nothing, and a table can be replaced with rows read from itself. Each table has one writer at
a time. Nothing is ever deleted but
what a failed write has left: older versions stay readable, until whoever runs the storage removes
them. :func:`table_versions` says where they are.

Folders and files that other tools wrote are read as they are. Delta tables are left to Delta.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
# A stream's file sink lists its committed files here instead, and readers then see only those.
STREAM_LOG = "_spark_metadata"
# Spark and other readers skip names that begin with an underscore.
VERSIONS = "_versions"
MARKERS = f"{VERSIONS}/_current"
# Only there while Spark is writing, or after it died doing so.
UNFINISHED = "_temporary"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Version:
    """A state of a table: since when it counts, and the folders that hold its rows."""

    number: int
    since: datetime
    locations: tuple[str, ...]


def _at(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop has them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _holds(spark: SparkSession, path: str, name: str) -> bool:
    hpath, fs = _at(spark, f"{path.rstrip('/')}/{name}")
    return fs.exists(hpath)


def table_versions(spark: SparkSession, path: str) -> list[Version]:
    """All versions of the table at ``path``, the current one last; none if other tools wrote it."""
    hpath, fs = _at(spark, f"{path.rstrip('/')}/{MARKERS}")
    if not fs.exists(hpath):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(hpath)]
    versions: list[Version] = []
    for name in sorted(n for n in names if not n.startswith(".")):
        number, micros, kind, folder = name.split("_")
        location = f"{path.rstrip('/')}/{VERSIONS}/{folder}"
        # An addition belongs to the version that it was made for; a restored one names its own.
        before = next((v.locations for v in versions if kind == f"after{v.number}"), ())
        versions.append(Version(int(number), EPOCH + timedelta(microseconds=int(micros)), (*before, location)))
    return versions


def _commit(spark: SparkSession, path: str, folder: str, since: datetime | None, kind: str = "whole") -> None:
    """Make a complete folder the table's current version."""
    versions = table_versions(spark, path)
    if since is None:
        since = EPOCH + timedelta(microseconds=time.time_ns() // 1000)
    elif since.tzinfo is None:
        since = since.replace(tzinfo=timezone.utc)
    micros = (since - EPOCH) // timedelta(microseconds=1)
    number = versions[-1].number + 1 if versions else 1
    hpath, fs = _at(spark, f"{path.rstrip('/')}/{MARKERS}/{number:012d}_{micros}_{kind}_{folder}")
    fs.createNewFile(hpath)


def restore_version(spark: SparkSession, path: str, at: datetime) -> Version:
    """Make the version that was current at ``at`` (UTC if it has no zone) the current one again.

    No rows are written. Later versions stay, so this can be undone in the same way. If the table
    had no version by then, this is an error and changes nothing.
    """
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    known = [v for v in table_versions(spark, path) if v.since <= at]
    if not known:
        raise ValueError(f"{path} had no version at {at}")
    found = max(known, key=lambda v: (v.since, v.number))
    # The marker names the last folder; what that was added to comes with it.
    before = next((v for v in known if v.locations == found.locations[:-1]), None)
    kind = f"after{before.number}" if before else "whole"
    _commit(spark, path, found.locations[-1].rpartition("/")[2], found.since, kind)
    return table_versions(spark, path)[-1]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a whole table: a version, a single file, or a folder whose write committed.

    Spark leaves a ``_SUCCESS`` marker in a plain folder only after every task of a write has
    committed. A stream's output has its own log of committed files.
    """
    return bool(table_versions(spark, path)) or is_file(spark, path) or any(
        _holds(spark, path, name) for name in (SUCCESS_MARKER, STREAM_LOG)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    hpath, fs = _at(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stored_schema(spark: SparkSession, path: str, format: str = "parquet") -> StructType | None:
    """Schema of the table at ``path``, or None when there is none, or only what a dead write left."""
    hpath, fs = _at(spark, path)
    if not fs.exists(hpath) or not table_versions(spark, path) and _holds(spark, path, UNFINISHED):
        return None
    try:
        return scan_table(spark, path, format).schema
    except AnalysisException:
        return None


def _shape(schema: StructType) -> list[tuple[str, str]]:
    # Names and types only: files written by Spark read back as nullable.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def hides_batch_rows(spark: SparkSession, path: str) -> bool:
    """True when rows that no stream wrote are at ``path``: a stream there would hide them, or they it."""
    if table_versions(spark, path):
        return True
    hpath, fs = _at(spark, path)
    return fs.exists(hpath) and not _holds(spark, path, STREAM_LOG) and len(fs.listStatus(hpath)) > 0


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    hpath, fs = _at(spark, path)
    fs.delete(hpath, True)


def _write(
    df: DataFrame,
    path: str,
    format: str,
    since: datetime | None = None,
    check: Callable[[int], None] | None = None,
    check_rows: Callable[[DataFrame], None] | None = None,
    kind: str = "whole",
    **delta_options,
) -> int:
    """Write ``df`` as the table's next version and return the number of its rows, counted on the way.

    ``check`` gets that number, and ``check_rows`` the rows as they are stored, before the version
    becomes current; either may raise.
    """
    spark = df.sparkSession
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("n_rows")).write.format(format)
    if format == "delta":
        writer.mode("append" if kind != "whole" else "overwrite").options(**delta_options).save(path)
        return int(seen.get["n_rows"])
    folder = uuid.uuid4().hex
    location = f"{path.rstrip('/')}/{VERSIONS}/{folder}"
    try:
        writer.save(location)
        n = int(seen.get["n_rows"])
        if check:
            check(n)
        if check_rows:
            check_rows(spark.read.format(format).schema(df.schema).load(location))
    except BaseException:
        delete_folder(spark, location)
        raise
    _commit(spark, path, folder, since, kind)
    return n


def overwrite_table(df: DataFrame, path: str, format: str = "parquet", since: datetime | None = None) -> int:
    """Replace every row of the table at ``path`` with ``df``, keeping the table's schema.

    A write that adds, drops, renames or retypes a column is refused. If it is, or if the write
    fails, the table stays as it was. ``since`` is the time from which the new rows count, for
    :func:`restore_version`; by default now. Returns the number of rows written.
    """
    old = stored_schema(df.sparkSession, path, format)
    if old is not None and _shape(old) != _shape(df.schema):
        raise ValueError(
            f"schema of the write differs from the table at {path}: "
            f"table {old.simpleString()}, write {df.schema.simpleString()}"
        )
    return _write(df, path, format, since)


def replace_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    check: Callable[[int], None] | None = None,
    check_rows: Callable[[DataFrame], None] | None = None,
) -> int:
    """Replace the table at ``path`` with ``df``, rows and schema alike.

    For layers whose schema is found from the data on every run, such as bronze, where the API
    may add or drop optional fields between runs. ``check`` is given the number of rows written,
    ``check_rows`` the written rows, read from where they are stored; either may raise to keep the
    old table. Delta makes rows current as it writes them, so neither is called for it. Returns the
    number of rows.
    """
    return _write(df, path, format, check=check, check_rows=check_rows, overwriteSchema="true")


def append_table(df: DataFrame, path: str, format: str = "parquet") -> int:
    """Add the rows of ``df`` to the table at ``path``, all at once; only they are written.

    Columns may differ: what either side lacks is NULL there. Returns the number of rows added.
    """
    versions = table_versions(df.sparkSession, path) if format != "delta" else []
    if format != "delta" and not versions and stored_schema(df.sparkSession, path, format) is not None:
        raise ValueError(f"{path} was written by another tool; copy it with replace_table first")
    kind = f"after{versions[-1].number}" if versions or format == "delta" else "whole"
    return _write(df, path, format, kind=kind, mergeSchema="true")


def overwrite_merge_schema(df: DataFrame, path: str, format: str = "parquet") -> int:
    """Replace every row of the table at ``path``, widening its schema with ``df``'s new columns.

    The result has the table's columns in their order, then the new ones. Columns only the old
    table had are kept and are NULL in every row. A column whose type changes is refused. If it
    is, or if the write fails, the table stays as it was. Returns the number of rows written.
    """
    if format == "delta":
        return _write(df, path, format, mergeSchema="true")
    old = stored_schema(df.sparkSession, path, format)
    if old is None:
        return _write(df, path, format)
    new_types = {f.name: f.dataType for f in df.schema.fields}
    clashes = [
        f.name
        for f in old.fields
        if f.name in new_types and f.dataType.simpleString() != new_types[f.name].simpleString()
    ]
    if clashes:
        raise ValueError(f"write changes the type of column(s) {clashes} of the table at {path}")
    cols = [F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields]
    old_names = set(old.fieldNames())
    cols += [F.col(f.name) for f in df.schema.fields if f.name not in old_names]
    return _write(df.select(*cols), path, format)


def scan_table(spark: SparkSession, path: str, format: str = "parquet", require_complete: bool = False) -> DataFrame:
    """Read the current contents of a stored table.

    The rows stay those of now, whatever is written to the table later. With ``require_complete``,
    refuse a plain folder whose last write did not commit.
    """
    if format == "delta":
        return spark.read.format(format).load(path)
    if require_complete and not is_complete(spark, path):
        raise RuntimeError(f"table at {path} is missing or its last write did not finish")
    versions = table_versions(spark, path)
    parts = [spark.read.format(format).load(p) for p in (versions[-1].locations if versions else (path,))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def sql_over_files(spark: SparkSession, sql: str, format: str = "parquet", **tables) -> DataFrame:
    """Run ad hoc SQL over stored files.

    Each keyword binds a name to a path (read in ``format``) or to a DataFrame. When the SQL
    refers to a name as ``{name}`` the frame is passed to ``spark.sql`` as an argument; otherwise
    the name is registered as a temporary view of this session.
    """
    frames = {
        name: (scan_table(spark, src, format) if isinstance(src, str) else src) for name, src in tables.items()
    }
    if any("{" + name + "}" in sql for name in frames):
        return spark.sql(sql, **frames)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
