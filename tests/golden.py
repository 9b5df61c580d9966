"""A small, hand-made scenario of three deliveries (all names invented)
exercising wins, ties, half points, a duplicate result, an unknown driver,
a correction to no position and a late row."""

from __future__ import annotations

from pyspark.sql import SparkSession

from paddock.feeds import FEEDS
from paddock.sources.feeds import FrameFeeds, with_file_date

DATES = ("2021-03-21", "2021-03-28", "2021-04-18")

# resultId, raceId, driverId, constructorId, position, points, file_date
RESULTS = [
    (1, 1, 1, 1, 1, 10.0, DATES[0]),
    (2, 1, 2, 1, 2, 6.0, DATES[0]),
    (3, 1, 3, 2, 3, 4.5, DATES[0]),
    (4, 1, 4, 2, None, 0.0, DATES[0]),
    (5, 2, 2, 1, 1, 10.0, DATES[0]),
    (6, 2, 1, 1, 2, 6.0, DATES[0]),
    (7, 2, 3, 2, 10, 1.0, DATES[0]),
    (8, 2, 4, 2, 11, 0.0, DATES[0]),
    (9, 2, 3, 2, 12, 0.0, DATES[0]),
    (10, 2, 99, 2, 4, 3.0, DATES[0]),
    (11, 3, 1, 1, 1, 25.0, DATES[1]),
    (12, 3, 2, 1, 2, 18.0, DATES[1]),
    (13, 3, 3, 2, 3, 15.0, DATES[1]),
    (11, 3, 1, 1, None, 0.0, DATES[2]),
    (12, 3, 2, 1, 1, 25.0, DATES[2]),
    (14, 3, 4, 2, 2, 25.0, DATES[2]),
]


def golden_feeds(spark: SparkSession, dates=DATES, results=RESULTS) -> FrameFeeds:
    def frame(feed, rows):
        return spark.createDataFrame(rows, with_file_date(FEEDS[feed].raw_schema))

    circuits, races, teams, drivers = [], [], [], []
    for d in dates:
        circuits.append((1, "ring", "Ring Park", "Ringtown", "Nowhere", "1.5", "\\N", "", "u", d))
        races += [(1, 2020, 1, 1, "Opening Prix", _date(2020, 3, 1), "\\N", "u", d),
                  (2, 2020, 2, 1, "Second Prix", _date(2020, 4, 1), "14:10:00", "u", d),
                  (3, 2021, 1, 1, "New Season Prix", _date(2021, 3, 14), "25:00:00", "u", d)]
        teams += [(1, "alpha", "Alpha", "Utopian", "u", d), (2, "beta", "Beta", "Utopian ", "u", d)]
        drivers += [(i, f"d{i}", None, f"D{i}", (f"First{i}", f"Last{i}"), "1990-01-0" + str(i),
                     "Utopian", "u", d) for i in (1, 2, 3, 4)]
    result_rows = [(rid, race, drv, team, None, None, pos, str(pos) if pos else "R",
                    pos or 20, pts, 50, "\\N", None, None, None, "\\N", None, 1, d)
                   for rid, race, drv, team, pos, pts, d in results]
    empty = []
    return FrameFeeds({
        "circuits": frame("circuits", circuits),
        "races": frame("races", races),
        "constructors": frame("constructors", teams),
        "drivers": frame("drivers", drivers),
        "results": frame("results", result_rows),
        "pit_stops": frame("pit_stops", empty),
        "lap_times": frame("lap_times", empty),
        "qualifying": frame("qualifying", empty),
    })


def _date(y, m, d):
    import datetime
    return datetime.date(y, m, d)
