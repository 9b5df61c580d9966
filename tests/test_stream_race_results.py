"""Race results from five streams: pieces in any order, a stop halfway through a
delivery and a piece that comes too late all end where the batch load ends."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from golden import DATES, golden_feeds
from paddock.feeds import PRESENTATION_TABLES, RESULTS_TABLE
from paddock.lakehouse import Lakehouse
from paddock.plans import catch_up as applying, control
from paddock.streaming.race_results import STREAMED, end_of_input, race_results_stream


def state(lake):
    return {s.name: sorted(str(r) for r in lake.table(s).read().drop(
        "created_date", "ingestion_date", "updated_date").collect())
        for s in (RESULTS_TABLE, *PRESENTATION_TABLES)}


def test_pieces_stops_and_late_pieces_change_nothing(spark, tmp_path, monkeypatch):
    source = golden_feeds(spark)
    whole = Lakehouse(spark, str(tmp_path / "whole"))
    applying.catch_up(whole, source)
    lake, landing, progress = Lakehouse(spark, str(tmp_path / "lake")), str(tmp_path / "land"), str(tmp_path / "p")

    def land(date, feeds=STREAMED, rows=F.lit(True)):
        for feed in feeds:
            source.feed(feed).where((F.col("file_date") == date) & rows).write.mode("append").parquet(
                f"{landing}/{feed}")

    def run():
        race_results_stream(lake, landing, progress).awaitTermination()

    odd = F.col("resultId") % 2 == 1
    land(DATES[0], ("results",), odd)
    run()
    land(DATES[0], ("results",), ~odd)
    land(DATES[0], STREAMED[:4])
    held_back = F.col("resultId") == 13
    land(DATES[1], ("results",), ~held_back)
    run()
    # the later delivery was first met just now, so the first may still lack a piece
    assert control.applied_deliveries(lake) == {}

    land(DATES[1], STREAMED[:4])
    refresh = applying.refresh_presentation_layer
    monkeypatch.setattr(applying, "refresh_presentation_layer", lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(applying, "refresh_presentation_layer", refresh)
    run()
    assert list(control.applied_deliveries(lake)) == [DATES[0]]

    land(DATES[2])
    end_of_input(lake, landing, progress)
    assert state(lake) != state(whole)
    land(DATES[1], ("results",), held_back)  # too late: its delivery and the next are applied
    run()
    assert state(lake) == state(whole)
