"""Restartable application of deliveries.

A durable record lists the deliveries fully applied. A run applies, in date
order, every delivery not yet recorded: load all eight feeds, refresh the
four presentation tables, then record it. A delivery interrupted midway is
redone whole (every step is an idempotent upsert or a whole recompute); a
delivery older than the latest recorded one is never applied after it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from paddock.feeds import FEED_ORDER, FEEDS, PRESENTATION_TABLES
from paddock.lakehouse import Lakehouse
from paddock.plans import control
from paddock.plans.first_load import load_together, present_together
from paddock.plans.ingest import load_delivery
from paddock.plans.presentation import refresh_presentation_layer
from paddock.plans.restate import Checksums, checksums, record_checksums, recorded_checksums

log = logging.getLogger(__name__)

#: Feeds that no presentation table reads, so they may run ahead of the others.
FREE_FEEDS = ("pit_stops", "lap_times", "qualifying")

#: Presentation tables that are made from another one.
MADE_FROM = {"driver_standings": ("race_results",), "constructor_standings": ("race_results",)}


def pending_deliveries(all_dates: list[str], applied: dict[str, int]) -> list[str]:
    latest = max(applied) if applied else None
    return [d for d in sorted(all_dates)
            if d not in applied and (latest is None or d > latest)]


def catch_up(lake: Lakehouse, source, data_source: str = "feed",
             only: tuple[str, ...] = FEED_ORDER) -> DataFrame:
    """Apply every pending delivery, or ``only`` some feeds of each; returns the record
    (file_date, seq). The presentation tables need all but laps, stops and qualifying."""
    all_dates = source.deliveries()
    applied = control.applied_deliveries(lake)
    skipped = [d for d in all_dates if d not in applied and applied and d < max(applied)]
    if skipped:
        log.warning("deliveries older than the latest applied one are not applied: %s", skipped)
    pending = pending_deliveries(all_dates, applied)
    if pending:
        for spec in (*(f.table for f in FEEDS.values()), *PRESENTATION_TABLES):
            if spec.partition:
                lake.table(spec).recover()
    sums = checksums(source, only, pending) if pending else {}
    presented = control.presented_deliveries(lake) if pending else {}
    for file_date in pending:
        if file_date in presented:
            rest = tuple(feed for feed in only if feed in FREE_FEEDS)
            _load_new(lake, source, file_date, data_source, rest, sums)
        else:
            _load_new(lake, source, file_date, data_source, only, sums)
            refresh_presentation_layer(lake, file_date)
        control.record_applied(lake, file_date, all_dates.index(file_date) + 1)
    return control.read_log(lake, "applied_deliveries").select("file_date", "seq")


def catch_up_presentation(lake: Lakehouse, source, data_source: str = "feed",
                          table: str | None = None) -> None:
    """Bring the presentation layer up to date, with the feeds that it reads. ``catch_up``
    then has only the ``FREE_FEEDS`` of these deliveries left to load.

    With a ``table``, only that one and what it is made from are refreshed. Such a
    lakehouse is for that table alone: ``catch_up`` would take the others as done."""
    steps = (*MADE_FROM.get(table, ()), table) if table else None
    all_dates = source.deliveries()
    pending = pending_deliveries(
        all_dates, control.applied_deliveries(lake) | control.presented_deliveries(lake))
    needed = tuple(feed for feed in FEED_ORDER if feed not in FREE_FEEDS)
    sums = checksums(source, needed, pending) if pending else {}
    # standings can't be stored for a race without a season
    new = not any(lake.table(spec).exists() for spec in PRESENTATION_TABLES) and (
        source.feed("races").where("year IS NULL").isEmpty())
    if new and load_together(lake, source, needed, pending, data_source):
        present_together(lake, source, pending, steps)
        _record_together(lake, sums)
        control.write_logs(lake, "presented_deliveries", [(d, all_dates.index(d) + 1) for d in pending])
        return
    for file_date in pending:
        _load_new(lake, source, file_date, data_source, needed, sums)
        refresh_presentation_layer(lake, file_date, steps)
        seq = all_dates.index(file_date) + 1
        control.write_log(lake, "presented_deliveries", file_date, [(file_date, seq)])


def catch_up_feed(lake: Lakehouse, source, feed: str, data_source: str = "feed",
                  alone: bool = False) -> None:
    """Load every pending delivery of one of the ``FREE_FEEDS``, whatever the state of
    the other feeds; ``catch_up`` won't load these rows again. In a lakehouse that holds
    the feed ``alone``, it may be any feed."""
    if feed not in FREE_FEEDS and not alone:
        raise ValueError(f"{feed} can't run ahead: presentation tables read it")
    pending = pending_deliveries(source.deliveries(), control.applied_deliveries(lake))
    sums = checksums(source, (feed,), pending) if pending else {}
    if load_together(lake, source, (feed,), pending, data_source):
        _record_together(lake, sums)
        return
    for file_date in pending:
        _load_new(lake, source, file_date, data_source, (feed,), sums)


def _record_together(lake: Lakehouse, sums: Checksums) -> None:
    control.write_logs(lake, "feed_checksums", [(*which, *value) for which, value in sums.items()], by="feed")


def _load_new(lake: Lakehouse, source, file_date: str, data_source: str, only: tuple[str, ...],
              sums: Checksums) -> None:
    """Load the feeds of a delivery that haven't been loaded as they are now."""
    loaded = recorded_checksums(lake)
    new = tuple(feed for feed in only if (file_date, feed) not in loaded
                or loaded[file_date, feed] != sums.get((file_date, feed)))
    load_delivery(lake, source, file_date, data_source, new)
    record_checksums(lake, file_date, {k: v for k, v in sums.items() if k[1] in new})
