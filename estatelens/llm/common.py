"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import run_dir

#: Words are runs of anything but these ASCII white-space characters; ``bytes.split()`` splits at the same ones.
WORD = r"[^\x20\x09-\x0D]+"
#: The setting that, once it has a value, sizes file splits instead of the number of cores.
SPLITS = "spark.sql.files.minPartitionNum"


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Number the rows of a table read from storage.

    The number comes from the file split and the place in it, so separate
    scans of one table in one session agree, and so does a repeated task.
    Spark sizes the splits by the number of cores, which changes as executors
    come and go; the session therefore keeps the number it has at the first call.
    """
    conf = df.sparkSession.conf
    if not conf.get(SPLITS, None):
        conf.set(SPLITS, str(df.sparkSession.sparkContext.defaultParallelism))
    return df.withColumn(name, F.monotonically_increasing_id())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint
    folder and read it back: its lineage is cut, a lost executor takes nothing
    with it, and Spark knows the size when it picks a join."""
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until no column of ``df`` has the name."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``with_row_id`` number is in ``dropped.row_id``."""
    key = free_name(docs, "row_id")
    gone = dropped.select(F.col("row_id").alias(key))
    return with_row_id(docs, key).join(gone, key, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that only a few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
