"""Raw advert-site exports, read with declared schemas.

Declaring the schema avoids a schema-inference pass over the files and makes
a drifted export fail at read time instead of deep inside a report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLACE_KINDS_SCHEMA = T.StructType([
    T.StructField("kind_id", T.LongType()),
    T.StructField("kind_name", T.StringType()),
])

PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("kind_id", T.LongType()),
])

FLATS_SCHEMA = T.StructType([
    T.StructField("flat_id", T.LongType()),
    T.StructField("place_id", T.LongType()),
    T.StructField("total_area", T.DoubleType()),
    T.StructField("living_area", T.DoubleType()),
    T.StructField("kitchen_area", T.DoubleType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("ceiling_height", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("floors_total", T.IntegerType()),
    T.StructField("is_apartment", T.BooleanType()),
    T.StructField("open_plan", T.BooleanType()),
    T.StructField("balconies", T.IntegerType()),
    T.StructField("airport_dist_m", T.DoubleType()),
    T.StructField("center_dist_m", T.DoubleType()),
    T.StructField("parks_3km", T.IntegerType()),
    T.StructField("ponds_3km", T.IntegerType()),
])

ADVERTS_SCHEMA = T.StructType([
    T.StructField("advert_id", T.LongType()),
    T.StructField("flat_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("exposure_days", T.DoubleType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("total_images", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

ADVERT_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("advert_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("new_price", T.DoubleType()),
])

RAW_SCHEMAS = {
    "place_kinds": PLACE_KINDS_SCHEMA,
    "places": PLACES_SCHEMA,
    "flats": FLATS_SCHEMA,
    "adverts": ADVERTS_SCHEMA,
    "advert_changes": ADVERT_CHANGES_SCHEMA,
}


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of one export: ``<base_dir>/<name>.<fmt>``."""
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_raw(
    spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read one raw export (``<base_dir>/<name>.<fmt>``) with its declared
    schema; ``options`` go to the reader (``header`` for CSV, say)."""
    return (
        spark.read.schema(RAW_SCHEMAS[name]).format(fmt).options(**(options or {}))
        .load(table_path(base_dir, name, fmt))
    )


@dataclass(frozen=True)
class RawTables:
    """The five exports of one snapshot. Reading is lazy: nothing is scanned
    until a job runs, and each job scans only the columns it uses."""

    adverts: DataFrame
    flats: DataFrame
    places: DataFrame
    place_kinds: DataFrame
    advert_changes: DataFrame

    @classmethod
    def load(
        cls, spark: SparkSession, base_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None
    ) -> "RawTables":
        return cls(**{name: read_raw(spark, base_dir, name, fmt, options) for name in RAW_SCHEMAS})
