"""Stream jobs over the change feed: results equal the whole-feed answer
whatever the batch boundaries, after a restart, and after a replayed batch.

The feed is split into files in arrival order, so late events (arriving
days after they happened) cross batch boundaries."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from compare import diff_rows, duckdb_rows

from estatelens.plans.duckdb_sql import reference_sql
from estatelens.sources.raw import ADVERT_CHANGES_SCHEMA
from estatelens.sources.sinks import read_published
from estatelens.streaming import feed_state

CHUNKS = 6


def _write_chunks(src_dir: str, dst: str, chunks: range) -> None:
    table = pq.read_table(os.path.join(src_dir, "advert_changes.parquet")).sort_by("received_at")
    size = -(-table.num_rows // CHUNKS)
    os.makedirs(dst, exist_ok=True)
    for k in chunks:
        pq.write_table(table.slice(k * size, size), os.path.join(dst, f"arrival-{k:03d}.parquet"))


def _expected(src_dir: str, name: str):
    _, rows = duckdb_rows(src_dir, reference_sql()[name])
    return rows


RUNNERS = {
    "advert_state_upsert": feed_state.run_advert_state,
    "removal_events_stream": feed_state.run_removal_counts,
}


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_stream_in_many_batches_equals_whole_feed(spark, odd, scratch, name):
    feed = os.path.join(scratch, "feed")
    _write_chunks(odd, feed, range(CHUNKS))
    out = RUNNERS[name](spark, feed, os.path.join(scratch, "out"), max_files_per_trigger=1)
    assert not diff_rows([tuple(r) for r in out.collect()], _expected(odd, name))


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_stream_resumes_after_stop_without_double_counting(spark, odd, scratch, name):
    feed = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    _write_chunks(odd, feed, range(0, 3))
    RUNNERS[name](spark, feed, out, max_files_per_trigger=2)
    _write_chunks(odd, feed, range(3, CHUNKS))
    final = RUNNERS[name](spark, feed, out, max_files_per_trigger=2)
    assert not diff_rows([tuple(r) for r in final.collect()], _expected(odd, name))
    if name == "removal_events_stream":
        written = read_published(spark, f"{out}/tables", feed_state.REMOVAL_COUNTS)
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, final.collect()))


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_replayed_batch_is_merged_once(spark, odd, scratch, name):
    feed = os.path.join(scratch, "feed")
    out = os.path.join(scratch, "out")
    _write_chunks(odd, feed, range(CHUNKS))
    RUNNERS[name](spark, feed, out, max_files_per_trigger=2)
    # Forget the commit of the last batch, as if the job stopped right after
    # publishing it: the restarted query runs that batch again.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name_ in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name_)):
            os.remove(os.path.join(commits, name_))
    again = RUNNERS[name](spark, feed, out, max_files_per_trigger=2)
    assert not diff_rows([tuple(r) for r in again.collect()], _expected(odd, name))


def test_very_late_first_delivery_and_unknown_event_types_count(spark, scratch):
    # Made-up events: the removal of advert 1 arrives years late, advert 2 has only an event of another type.
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    day = lambda year: dt.datetime(year, 3, 5)
    events = [
        [(1, 1, "price", day(2019), day(2019), 5.0)], [(2, 1, "removed", day(2018), day(2018), None)], [(3, 2, "promoted", day(2017), day(2019), None)],
    ]
    for k, rows in enumerate(events):
        spark.createDataFrame(rows, ADVERT_CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
    state = {r.advert_id: r for r in feed_state.run_advert_state(spark, feed, os.path.join(scratch, "out"), max_files_per_trigger=1).collect()}
    assert state[1].removed_at == day(2018) and state[1].current_price == 5.0 and state[1].last_changed_at == day(2019)
    assert state[2].last_changed_at == day(2017) and state[2].removed_at is None
