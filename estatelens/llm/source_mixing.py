"""Mix document sources towards target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.common import WORD, free_name, stored, whole_text, with_row_id

#: No document is taken more often than this.
MAX_REPEATS = 3
#: Hash seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS = 32


def source_targets(totals: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share the sum of all sizes. A source stops at ``max_repeats`` times its
    size and the others share what it leaves, which ends at one common level:
    each source gets the smaller of its limit and level times weight.
    """
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        totals.withColumn("place", place)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * max_repeats)
        .withColumn("level", (F.sum("source_size").over(everything) - before) / left)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def draw(seed: Column) -> Column:
    """A number from 0 up to 1 that depends on the document and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64("identity", seed), 11) / F.lit(float(2**53))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often each document enters the mix.

    A source's rate is its target over its size in words. Each of its documents
    is taken floor(rate) times, and once more if its hash falls below the
    fraction that is left. The hash is seeded, and each source uses the seed of
    ``SEEDS`` whose total comes nearest its target, so long documents in a
    small source do not pull the mix away. Reruns give the same mix.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, ``source``; a
    table read from storage): row_id, doc_id, size, source_size, target,
    copies, taken. Null sources form one source; null and empty texts have
    size 0; rows repeated in full are drawn alike. Further columns are ignored.
    """
    sized = stored(
        with_row_id(docs.select("doc_id", "source", whole_text().alias("text"))).select(
            "row_id", "doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("identity"),
        ),
        "document-sizes",
    )
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    rates = source_targets(totals, weights, max_repeats).withColumn("rate", rate).withColumn("whole", F.floor("rate"))
    rates = stored(rates.withColumn("fraction", F.col("rate") - F.col("whole")).withColumnRenamed("source", "of"), "source-rates")
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("of")))
    extra = [F.sum(F.when(draw(F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"extra_{k}") for k in range(SEEDS)]
    missed = lambda k: F.abs(F.col("target") - F.col("whole") * F.col("source_size") - F.col(f"extra_{k}"))
    best = F.array_min(F.array(*[F.struct(missed(k).alias("missed"), F.lit(k).alias("seed")) for k in range(SEEDS)]))["seed"]
    seeds = (
        drawn.groupBy("of").agg(*extra).withColumnRenamed("of", "drawn_for")
        .join(rates, F.col("drawn_for").eqNullSafe(F.col("of")))
        .select("of", "source_size", "target", "whole", "fraction", best.alias("seed"))
    )
    copies = F.col("whole") + (draw(F.col("seed")) < F.col("fraction")).cast("long")
    return (
        sized.join(stored(seeds, "source-seeds"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", copies)
        .select("row_id", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    key, times = free_name(docs, "row_id"), free_name(docs, "copies")
    taken = mix_sources(docs, weights, max_repeats).where("copies > 0")
    taken = taken.select(F.col("row_id").alias(key), F.col("copies").alias(times))
    repeated = with_row_id(docs, key).join(taken, key).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
    return repeated.select(*[f"`{c}`" for c in docs.columns])
