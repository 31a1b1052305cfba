"""Publishing result tables to files for dashboards and later jobs.

A published table lives in ``<root>/<name>/`` as a series of version
folders. Each run writes a new version folder with Spark's parquet writer,
reads it back to count and verify the rows, and only then drops a
``_PUBLISHED`` marker into it. Readers take the newest version that carries
the marker, so a table switches from one complete version to the next in
one step: a stop in the middle of a run leaves an unmarked folder that no
reader sees, and a rerun publishes a new complete version. A version may
hold several sub-tables that must change together (a stream's state and
its counts); they share one marker.

Old versions are left in place for the operator's retention policy; the
library never removes a folder it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PUBLISHED_MARKER = "_PUBLISHED"
SINGLE = "data"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def _new_version(prefix: str | None = None) -> str:
    stamp = prefix or f"v{time.time_ns():020d}"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def published_versions(
    spark: SparkSession, root: str, name: str, prefix: str = "", after: str = "", newest: bool = False
) -> list[str]:
    """Version folders of a table that carry the publish marker, oldest first
    (version names sort in publication order). Only names that start with
    ``prefix`` and sort behind ``after`` are looked into, and with ``newest``
    only the last published one is returned, so the work does not grow with
    the versions a table has gathered beyond one listing of their names."""
    fs, table = _hadoop_path(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(table):
        return []
    folders = {s.getPath().getName(): s.getPath() for s in fs.listStatus(table) if s.isDirectory()}
    versions = []
    for version in sorted((v for v in folders if v.startswith(prefix) and v > after), reverse=True):
        if fs.exists(folders[version].suffix(f"/{PUBLISHED_MARKER}")):
            versions.append(folders[version].toString())
            if newest:
                break
    return versions[::-1]


# Text formats carry a header so a dashboard tool can read column names.
FORMAT_OPTIONS = {"csv": {"header": "true"}}


def read_published(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    table: str | None = None,
    schema=None,
) -> DataFrame:
    """The current version of a published table (or of one of its
    sub-tables). Text formats are read with ``schema`` when given."""
    versions = published_versions(spark, root, name, newest=True)
    if not versions:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    reader = spark.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{versions[-1]}/{table or SINGLE}")


def publish_tables(
    tables: dict[str, DataFrame],
    root: str,
    name: str,
    fmt: str = "parquet",
    version: str | None = None,
    expected_rows: dict[str, int] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write several sub-tables as one new version of ``name`` and publish
    them together. Returns the version folder and the row count read back
    for each sub-table. It must equal ``expected_rows``, by default the number
    of rows counted on their way into the files; else nothing is published and
    the call raises."""
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    folder = f"{root.rstrip('/')}/{name}/{_new_version(version)}"
    counts = {}
    for sub, df in tables.items():
        path = f"{folder}/{sub}"
        options = FORMAT_OPTIONS.get(fmt, {})
        sent = Observation()
        counted = df.observe(sent, F.count(F.lit(1)).alias("rows"))
        counted.write.format(fmt).options(**options).mode("errorifexists").save(path)
        counts[sub] = spark.read.format(fmt).options(**options).load(path).count()
        want = (expected_rows or {}).get(sub, sent.get["rows"])
        if want != counts[sub]:
            raise RuntimeError(f"{name}/{sub}: expected {want} rows but read back {counts[sub]}")
    fs, marker = _hadoop_path(spark, f"{folder}/{PUBLISHED_MARKER}")
    fs.create(marker, False).close()
    return folder, counts


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    fmt: str = "parquet",
    expected_rows: int | None = None,
    view: str | None = None,
) -> tuple[DataFrame, int]:
    """Write ``df`` as a new version of table ``name`` and make it current.
    Returns the written data read back and its row count. ``view`` names a
    catalog view that is switched to the new version, for tools that can't look
    for the publish marker (Parquet only)."""
    expected = None if expected_rows is None else {SINGLE: expected_rows}
    folder, counts = publish_tables({SINGLE: df}, root, name, fmt, expected_rows=expected)
    reader = df.sparkSession.read.format(fmt).options(**FORMAT_OPTIONS.get(fmt, {}))
    if fmt != "parquet":
        reader = reader.schema(df.schema)
    if view:
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{folder}/{SINGLE}`")
    return reader.load(f"{folder}/{SINGLE}"), counts[SINGLE]
