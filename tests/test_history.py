"""Versions of snapshot rows, by hand and against a plain loop."""

from collections import defaultdict

from paddock.feeds import FEEDS
from paddock.plans.history import SNAPSHOTS, delivery_dates, versions, write_history
from paddock.sources.feeds import TableFeeds


def test_versions_by_hand(spark):
    rows = [
        (1, "a", None, "d1"), (1, "a", None, "d1"), (1, "a", None, "d2"), (1, "b", 5, "d3"), (1, "b", 5, "d4"),
        (2, "x", 1, "d1"), (2, "x", 1, "d3"), (2, "x", 1, "d4"),                      # missing in d2
        (3, "p", 1, "d1"), (3, "p", 1, "d2"), (3, "q", 1, "d2"), (3, "p", 1, "d3"),   # d2 is unclear
        (4, "n", 1, "d4"), (None, "z", 1, "d1")]
    delivered = spark.createDataFrame(rows, "k long, name string, size int, file_date string")
    got = {(r.k, r.valid_from): (r.valid_to, r.changed)
           for r in versions(delivered, "k", ["d1", "d2", "d3", "d4"]).collect()}
    assert got == {
        (1, "d1"): ("d3", None), (1, "d3"): (None, "name,size"),
        (2, "d1"): ("d2", None), (2, "d3"): (None, ""),
        (3, "d1"): ("d4", None), (4, "d4"): (None, None)}


def plain_versions(rows, key, columns, dates):
    held = defaultdict(set)
    for r in rows:
        held[r[key], r["file_date"]].add(tuple(r[c] for c in columns))
    for k in {k for k, _ in held}:
        start = now = before = None
        for date in dates:
            found = held.get((k, date), {None})
            if len(found) > 1:
                continue
            (row,) = found
            if row == now:
                continue
            if now is not None:
                yield k, start[0], date, start[1]
                before = now
            if row is not None:
                start = date, None if before is None else ",".join(
                    c for c, a, b in zip(columns, row, before) if a != b)
            now = row
        if now is not None:
            yield k, start[0], None, start[1]


def test_history_of_all_snapshots_equals_a_plain_loop(spark, data_dir, scratch):
    source = TableFeeds(spark, f"{data_dir}/sf0.001")
    dates = delivery_dates(source)
    expected = set()
    for feed in SNAPSHOTS:
        columns = FEEDS[feed].raw_schema.names
        expected |= {(feed, *v) for v in plain_versions(
            source.feed(feed).collect(), FEEDS[feed].raw_key[0], columns, dates)}
    got = list(map(tuple, write_history(source, scratch).collect()))
    assert len(got) == len(expected) > 0 and set(got) == expected
    assert any(v[4] for v in got)
    drivers = spark.read.parquet(f"{scratch}/drivers")
    assert drivers.columns == [*FEEDS["drivers"].raw_schema.names, "valid_from", "valid_to", "changed"]
