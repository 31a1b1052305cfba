"""Structured Streaming jobs over the advert change feed.

Both jobs read the feed folder (or file) as a stream and drop repeated
deliveries with streaming ``dropDuplicates`` on ``change_id`` (the seen ids
live in Spark's checkpointed state store).

- :func:`run_advert_state` keeps one row per advert (number of distinct
  price events, latest price, earliest removal, latest change) with a
  streaming aggregation in update mode: Spark's state store holds each
  advert's totals, and every micro-batch appends only the adverts it
  changed, as one changelog version. The current table is each advert's
  row from its latest version; :func:`compact_advert_state` folds the
  changelog into a snapshot so reads stay short.
- :func:`run_removal_counts` runs the same stream, then counts removals per
  calendar month from the state it leaves and publishes the counts.

Every merge rule is associative and commutative (sums, min, max, and
max-by on ``(changed_at, change_id)``), so the final tables depend only on
the whole feed, not on arrival order, lateness or batch boundaries.

Exactly-once: each batch's output is written as a new version folder named
after the batch id and becomes visible only when its publish marker is
written (see :mod:`estatelens.sources.sinks`). If the job stops after that,
the restarted query replays the batch, finds the version already published
and only lets the batch commit its streaming state; if it stops before, the
unmarked folder is ignored and the batch is written again.

Scale notes: the dedupe and aggregation state lives in the RocksDB state
store provider (set by :func:`estatelens.session.build_session`) on local
disk, checkpointed to the shared folder. Both jobs' batch cost grows with
the batch, not with the state. The per-advert state grows with the number
of adverts and the dedupe state with the feed, because a repeated delivery
may come at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.feed import PRICE, REMOVED, change_kind, event_order
from estatelens.sources.raw import ADVERT_CHANGES_SCHEMA
from estatelens.sources.sinks import publish_table, publish_tables, published_versions

ADVERT_CHANGELOG = "advert_state_changes"
ADVERT_SNAPSHOT = "advert_state_snapshot"
REMOVAL_COUNTS = "removal_counts"

ADVERT_STATE_COLUMNS = ["advert_id", "price_events", "current_price", "removed_at", "last_changed_at"]


def feed_stream(
    spark: SparkSession,
    feed_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed as a deduplicated stream with the normalised ``kind``.

    Every seen ``change_id`` stays in the state store, so a repeated delivery
    is dropped and a first one counts, however late either comes."""
    reader = spark.readStream.schema(ADVERT_CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_folder(spark, feed_path):
        # A single exported file: the file source takes a non-glob path as
        # its partition base folder, so name the file through a glob.
        parent, name = feed_path.rstrip("/").rsplit("/", 1)
        feed_path = f"{parent}/{{{name}}}"
    events = reader.parquet(feed_path)
    return events.dropDuplicates(["change_id"]).withColumn("kind", change_kind())


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _already_merged(spark: SparkSession, root: str, name: str, batch_id: int) -> bool:
    return bool(published_versions(spark, root, name, prefix=f"{_batch_version(batch_id)}-"))


def _drain(batch: DataFrame) -> None:
    """Run a replayed batch without output: its streaming state (the seen
    change ids) must still be committed for the batch."""
    batch.write.format("noop").mode("overwrite").save()


# Advert state -----------------------------------------------------------------


def advert_partials(events: DataFrame) -> DataFrame:
    """Per-advert totals of distinct events; an event of another type counts as a change only."""
    is_price = F.col("kind") == PRICE
    price_key = F.when(is_price, event_order())
    return events.groupBy("advert_id").agg(
        F.count_if(is_price).alias("price_events"),
        F.max(price_key).alias("price_key"),
        F.max_by(F.when(is_price, F.col("new_price")), price_key).alias("current_price"),
        F.min(F.when(F.col("kind") == REMOVED, F.col("changed_at"))).alias("removed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def _batch_of(version_path: str) -> int:
    """Batch id encoded in a version folder name (``b000000000012-...``)."""
    return int(version_path.rstrip("/").rsplit("/", 1)[-1][1:13])


def run_advert_state(
    spark: SparkSession,
    feed_path: str,
    out_root: str,
    max_files_per_trigger: int | None = None,
    compact: bool = True,
) -> DataFrame:
    """Stream the feed into the advert state under ``out_root`` until all
    available files are processed; return the current state.

    Each batch's output holds the complete totals of the adverts the batch
    touched (update mode), tagged with the batch id. With ``compact`` the
    changelog is folded into a snapshot once the run ends."""
    tables = f"{out_root.rstrip('/')}/tables"

    def append(batch: DataFrame, batch_id: int) -> None:
        if _already_merged(spark, tables, ADVERT_CHANGELOG, batch_id):
            _drain(batch)
            return
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        publish_tables({"state": rows}, tables, ADVERT_CHANGELOG, version=_batch_version(batch_id))

    query = (
        advert_partials(feed_stream(spark, feed_path, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{out_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if compact:
        compact_advert_state(spark, out_root)
    return current_advert_state(spark, out_root)


def _advert_state_rows(spark: SparkSession, out_root: str) -> tuple[DataFrame | None, int]:
    """Latest snapshot plus the changelog versions after it, and the last
    batch id they cover."""
    tables = f"{out_root.rstrip('/')}/tables"
    snapshots = published_versions(spark, tables, ADVERT_SNAPSHOT, newest=True)
    covered = _batch_of(snapshots[-1]) if snapshots else -1
    paths = [f"{snapshots[-1]}/state"] if snapshots else []
    changes = published_versions(spark, tables, ADVERT_CHANGELOG, after=_batch_version(covered + 1))
    paths += [f"{v}/state" for v in changes]
    last = max([covered] + [_batch_of(v) for v in changes])
    if not paths:
        return None, last
    return spark.read.parquet(*paths), last


def current_advert_state(spark: SparkSession, out_root: str) -> DataFrame:
    """Each advert's row from the latest batch that touched it."""
    rows, _ = _advert_state_rows(spark, out_root)
    if rows is None:
        return spark.createDataFrame(
            [], "advert_id bigint, price_events bigint, current_price double, "
            "removed_at timestamp_ntz, last_changed_at timestamp_ntz"
        )
    # An advert has at most one row per batch, so taking each column from
    # the row of the largest batch id keeps whole rows; fixed-width columns
    # keep this a hash aggregate.
    return rows.groupBy("advert_id").agg(*[F.max_by(c, "batch_id").alias(c) for c in ADVERT_STATE_COLUMNS[1:]])


def compact_advert_state(spark: SparkSession, out_root: str) -> None:
    """Fold the changelog into a snapshot covering the last batch, so reads
    start from it. Older versions are left for the retention policy."""
    rows, last = _advert_state_rows(spark, out_root)
    if rows is None:
        return
    tables = f"{out_root.rstrip('/')}/tables"
    snapshots = published_versions(spark, tables, ADVERT_SNAPSHOT, newest=True)
    if snapshots and _batch_of(snapshots[-1]) >= last:
        return
    carried = [c for c in rows.columns if c not in ("advert_id", "batch_id")]
    latest = rows.groupBy("advert_id").agg(*[F.max_by(c, "batch_id").alias(c) for c in carried])
    snapshot = latest.withColumn("batch_id", F.lit(last).cast("long"))
    publish_tables({"state": snapshot}, tables, ADVERT_SNAPSHOT, version=_batch_version(last))


# Removal counts -----------------------------------------------------------------


def run_removal_counts(
    spark: SparkSession, feed_path: str, out_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the feed into the advert state under ``out_root``, count
    removals per calendar month from it and publish the counts as the new version
    of the table ``removal_counts``: each advert once, at its earliest removal,
    however late that event arrived."""
    counts = removals_by_month(run_advert_state(spark, feed_path, out_root, max_files_per_trigger))
    return publish_table(counts, f"{out_root.rstrip('/')}/tables", REMOVAL_COUNTS)[0]


def removals_by_month(state: DataFrame) -> DataFrame:
    """Adverts of the state table by the month of their earliest removal."""
    removed = state.where(F.col("removed_at").isNotNull())
    return removed.groupBy(F.year("removed_at").alias("year"), F.month("removed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("removed")
    )
