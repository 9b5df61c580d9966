"""Published race documents over three small deliveries: which delivery changed
each, and what they hold."""

import pytest
from pyspark.sql import functions as F

from paddock.feeds import FEEDS
from paddock.lakehouse import Lakehouse
from paddock.plans import documents
from paddock.sources.feeds import with_file_date

from golden import DATES, golden_feeds


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    feeds = golden_feeds(spark)

    def add(feed, rows):
        extra = spark.createDataFrame(rows, with_file_date(FEEDS[feed].raw_schema))
        feeds.frames[feed] = feeds.feed(feed).unionByName(extra)

    # the laps of one car come late, with one lap not timed, and are then sent again unchanged
    laps = [(1, 1, 3, 1, "", 93_000), (1, 1, 1, 1, "", 91_000), (1, 1, 2, 1, "", None)]
    add("lap_times", [(*lap, d) for lap in laps for d in DATES[1:]])
    add("pit_stops", [(1, 1, 2, 3, "", "", 2_000, DATES[1]), (1, 1, 1, 2, "", "", 2_000, DATES[1])])
    # the last delivery names a driver unknown before
    add("drivers", [(99, "d99", None, "D99", ("Late", "Comer"), "1990-01-01", "Utopian", "u", DATES[2])])
    # the second calendar lacks a race that the others have
    feeds.frames["results"] = feeds.feed("results").unionByName(
        feeds.feed("results").where("resultId = 1").withColumns(
            {"resultId": F.lit(50), "raceId": F.lit(7)}))
    feeds.frames["races"] = feeds.feed("races").unionByName(
        feeds.feed("races").where(f"raceId = 1 AND file_date != '{DATES[1]}'").withColumn("raceId", F.lit(7)))
    lake = Lakehouse(spark, str(tmp_path_factory.mktemp("documents")))
    lake.found = {r.race_id: r for r in documents.load_and_publish(lake, feeds).collect()}
    return lake


def test_each_document_tells_the_delivery_that_changed_it(lake):
    # laps came with the second; the driver's name, a correction and the lost race with the third
    assert {k: r.changed_on for k, r in lake.found.items()} == {
        1: DATES[1], 2: DATES[2], 3: DATES[2], 7: DATES[2]}


def test_documents_hold_ordered_results_laps_and_stops(lake):
    race = lake.found[1]
    assert (race.name, race.circuit, str(race.date)) == ("Opening Prix", "Ring Park", "2020-03-01")
    assert [(r.result_id, r.driver, r.position, r.points) for r in race.results] == [
        (1, "First1 Last1", 1, 10.0), (2, "First2 Last2", 2, 6.0), (3, "First3 Last3", 3, 4.5),
        (4, "First4 Last4", None, 0.0)]
    assert race.results[0].laps == [91_000, None, 93_000] and race.results[0].stops == [2, 3]
    assert race.results[1].laps == [] and race.results[1].stops == []
    assert "Late Comer" in [r.driver for r in lake.found[2].results]


def test_a_set_holds_only_what_its_delivery_changed(lake):
    sets = lake.spark.read.json(f"{lake.layer_path('presentation')}/race_documents/changes")
    held = {(str(r.file_date), r.race_id) for r in sets.select("file_date", "race_id").collect()}
    assert held == {(DATES[0], 1), (DATES[0], 2), (DATES[0], 7), (DATES[1], 1), (DATES[1], 3),
                    (DATES[2], 2), (DATES[2], 3), (DATES[2], 7)}


def test_publishing_again_changes_nothing(lake):
    documents.publish(lake, DATES[2])
    assert {r.race_id: r for r in documents.published(lake).collect()} == lake.found
