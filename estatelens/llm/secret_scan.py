"""Find secrets in texts, and tell live-looking credentials from copied examples."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import stored, whole_text, with_row_id

#: A name such as "password" with a value of 6 characters or more, an access key id, and a long hexadecimal number.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A bare credential: a long run of letters, digits and signs, which must hold a digit and letters in both cases.
BARE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: What a text with a named value must hold: a colon or equals sign after a name, or after two blanks. Looking back from
#: these few signs costs less than trying every letter as the start of a name.
NAMED_SIGN = r"""[:=](?<=(?i:password|passwd|secret|token|api_?key)["']?\x20?[:=]|\x20\x20[:=])"""
#: What a text with a bare credential must hold: a digit with 10 more signs of its run on one side.
LONG_RUN_DIGIT = r"[0-9](?:(?=[A-Za-z0-9+/_-]{10})|(?<=[A-Za-z0-9+/_-]{11}))"
KINDS = ("assign", "access", "hex", "owned", "copied")
#: Offsets are summed within stretches of so many matches and then over stretches.
STRETCH = 200
#: A value is a copied example from so many owners on, or from so many repositories on, whoever owns them.
#: Both lie well above the few holders that a live credential gets by being shared or quoted.
COPIED_OWNERS, COPIED_REPOSITORIES = 10, 100


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once. Spark computes a column again at
    each place that names it, and within a lambda again for each element."""
    return F.transform(F.array(value), use)[0]


def running_starts(steps: Column) -> Column:
    """Sums of ``steps`` before each place, in two levels, so that a text with
    very many matches doesn't take time with the square of their number."""
    def add(done: Column, part: Column) -> Column:
        starts = F.transform(part, lambda _, j: done["end"] + total(F.slice(part, 1, j)))
        return F.struct((done["end"] + total(part)).alias("end"), F.concat(done["starts"], starts).alias("starts"))

    stretches = once(steps, lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(s) - 1) / STRETCH).cast("int")), lambda i: F.slice(s, i * STRETCH + 1, STRETCH)
    ))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))
    return F.aggregate(stretches, none, add, lambda done: done["starts"])


def spans(text: Column, kind: int, pattern: str, value_group: int = 0, likely: Column | None = None) -> Column:
    """Where ``pattern`` matches, with code points from ``start`` up to ``end``, and the value there.
    Only texts that pass ``likely``, a cheaper test that every match passes, are searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    between = F.transform(F.split(text, pattern, -1), F.length)
    zipped = F.arrays_zip(between.alias("gap"), F.transform(found, F.length).alias("size"), values.alias("value"))
    # No match follows the last gap.
    made = once(F.filter(zipped, lambda x: x["size"].isNotNull()), lambda matches: F.zip_with(
        matches, running_starts(F.transform(matches, lambda x: x["gap"] + x["size"])),
        lambda x, before: F.struct(
            (before + x["gap"]).alias("start"), F.lit(kind).alias("kind"), (before + x["gap"] + x["size"]).alias("end"), x["value"].alias("value"),
        ),
    ))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    matched = text.rlike(pattern) if likely is None else likely & text.rlike(pattern)
    return F.when(matched, made.cast("array<struct<start:int,kind:int,end:int,value:string>>")).otherwise(none)


def scan_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id",
    copied_owners: int = COPIED_OWNERS, copied_repositories: int = COPIED_REPOSITORIES,
) -> DataFrame:
    """Find secrets in every whole text.

    Named values, access keys, long hexadecimal numbers and bare credentials
    that don't overlap one of these are all reported. The hashes of all values
    are counted over the corpus by distinct owners and repositories. Equal
    texts count once, for the least of their owners by hash, so mirroring a
    document doesn't make its keys look like examples. A value with at least
    ``copied_owners`` owners or ``copied_repositories`` repositories is a copied
    example, any other is live-looking and owner-specific; bare credentials have
    the kind ``copied`` or ``owned`` accordingly.

    Returns one row per row of ``docs`` (``doc_id``, ``text``, the owner and
    repository columns; a table read from storage): row_id, doc_id, and found,
    an array of start, kind (a place in ``KINDS``), end, owners, repositories,
    copied, by start and kind. A null text is empty; null owners count as one owner,
    null repositories of an owner as one repository. Further columns are ignored.
    """
    text = F.col("text")
    rows = with_row_id(docs.select(
        "doc_id", whole_text().alias("text"), F.xxhash64(F.col(owner), F.lit(owner)).alias("owner"), F.xxhash64(F.col(repository), F.lit(repository)).alias("repository")
    ))
    base = F.concat(
        F.filter(spans(text, 0, ASSIGN, 2, likely=text.rlike(NAMED_SIGN)), lambda x: F.length(x["value"]) >= 6),
        spans(text, 1, ACCESS, likely=text.contains("AKIA")), spans(text, 2, HEX),
    )
    mixed = lambda v: reduce(Column.__and__, [v.rlike(p) for p in ("[0-9]", "[a-z]", "[A-Z]")])
    bare = F.filter(
        spans(text, 3, BARE, likely=text.rlike(LONG_RUN_DIGIT)),
        lambda x: mixed(x["value"]) & ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"])),
    )
    found = rows.withColumn("content", F.xxhash64("text")).withColumn("base", base).withColumn("span", F.explode_outer(F.concat("base", bare)))
    # A row without a span keeps its own number as key, so that such rows don't gather under one.
    key = F.when(F.col("span").isNotNull(), F.xxhash64(F.col("span")["value"])).otherwise(F.col("row_id"))
    found = stored(
        found.select("row_id", "doc_id", "content", "owner", "repository", F.col("span").dropFields("value").alias("span"), key.alias("value")), "secret-spans"
    )
    held = found.where("span is not null").groupBy("value", "content").agg(F.min(F.struct("owner", "repository")).alias("holder"))
    held = held.select("value", "holder.*").distinct()
    held = held.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    held = stored(held.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "secret-owners")
    copied = (F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_repositories)
    kind = F.when((F.col("span")["kind"] == 3) & copied, 4).otherwise(F.col("span")["kind"])
    span = F.struct("span.start", kind.alias("kind"), "span.end", "owners", "repositories", copied.alias("copied"))
    return (
        found.join(held, "value", "left")
        .groupBy("row_id")
        .agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(F.col("span").isNotNull(), span))).alias("found"))
    )


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
