"""The presentation layer, refreshed per delivery.

* ``race_results``: each delivery's results widened with race, circuit,
  driver and team, upserted on (driver_id, race_id);
* ``driver_standings`` / ``constructor_standings``: points, wins and rank,
  recomputed for every season a delivery touches and upserted;
* ``calculated_race_results``: top-ten finishes scored 10 to 1 so that eras
  with different points scales compare, merged so that a match updates only
  the position, points and score.

Each refresh reads only what the delivery needs: the partitions it wrote, and for
the standings those that hold its seasons. ``race_results`` is split by race and not
by season, so a small table, ``season_ranges``, tells where each season's races are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import feeds
from paddock.feeds import (CALCULATED_RACE_RESULTS_TABLE, CONSTRUCTOR_STANDINGS_TABLE,
                           DRIVER_STANDINGS_TABLE, RACE_BUCKET, RACE_RESULTS_TABLE,
                           RESULTS_TABLE)
from paddock.lakehouse import Lakehouse, partition_filter, touched_values
from paddock.operators.upsert import upsert_all, upsert_columns
from paddock.plans import control
from paddock.plans.ingest import processed
from paddock.functions.columns import position_score


#: What a correction changes in a row that is scored already.
SCORE_UPDATES = ("position", "points", "calculated_points")


class RefreshError(RuntimeError):
    """A presentation step failed; later steps did not run."""


def widen_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                  drivers: DataFrame, constructors: DataFrame, *same: str) -> DataFrame:
    """Results joined to race, circuit, driver and team; a row missing any
    match is dropped (inner joins). Returns race_results columns without the
    refresh stamp. With ``same`` columns, such as the delivery, both sides must agree in them.

    No join is forced to broadcast: the planner broadcasts a dimension only
    when its measured size is under the broadcast threshold (adaptive
    execution re-checks with runtime sizes), and sort-merges otherwise.
    """
    r = races.select("race_id", "race_year", "race_name", F.col("date").alias("race_date"),
                     "circuit_id", *same)
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"), *same)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), *same)
    t = constructors.select("constructor_id", F.col("name").alias("team"), *same)
    joined = (results.join(r, ["race_id", *same]).join(c, ["circuit_id", *same])
              .join(d, ["driver_id", *same]).join(t, ["constructor_id", *same]))
    return joined.select(
        "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
        "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date")


def race_results_source(lake: Lakehouse, file_date: str, at: Column | None = None) -> DataFrame:
    """One delivery's stored results, widened, stamped with the refresh time."""
    results = lake.table(RESULTS_TABLE).written_by(file_date)
    wide = widen_results(results, processed(lake, "races"), processed(lake, "circuits"),
                         processed(lake, "drivers"), processed(lake, "constructors"))
    return wide.withColumn("created_date", at if at is not None else F.current_timestamp())


def season_standings(rows: DataFrame, group: list[str], *each: str) -> DataFrame:
    """Points, wins and rank per season and group.

    Rows with a NULL group column are skipped; total_points is NULL when all
    points are NULL. rank: 1 + groups of the season with more points, or
    equal points and more wins; a NULL total ranks below every number.
    The rank window sees one row per group, after aggregation. Standings after several
    deliveries are told apart by ``each``.
    """
    present = rows
    for g in group:
        present = present.where(F.col(g).isNotNull())
    agg = present.groupBy("race_year", *each, *group).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    order = Window.partitionBy("race_year", *each).orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc())
    return agg.withColumn("rank", F.rank().over(order))


def driver_standings_of(rows: DataFrame, *each: str) -> DataFrame:
    return season_standings(rows, ["driver_name", "driver_nationality"], *each).select(
        *DRIVER_STANDINGS_TABLE.columns, *each)


def constructor_standings_of(rows: DataFrame, *each: str) -> DataFrame:
    return season_standings(rows, ["team"], *each).select(*CONSTRUCTOR_STANDINGS_TABLE.columns, *each)


def scored_rows(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                races: DataFrame, *same: str) -> DataFrame:
    """Top-ten finishes scored ``11 - position``, with team, driver and season. ``same``
    columns, such as the delivery, must agree on both sides and are kept."""
    top = results.where(F.col("position").between(1, 10))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), *same)
    t = constructors.select("constructor_id", F.col("name").alias("team_name"), *same)
    r = races.select("race_id", "race_year", *same)
    joined = (top.join(d, ["driver_id", *same]).join(t, ["constructor_id", *same])
              .join(r, ["race_id", *same]))
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("double").alias("points"),
        position_score(F.col("position")).alias("calculated_points"), *same)


def calculated_source(lake: Lakehouse, file_date: str) -> DataFrame:
    results = lake.table(RESULTS_TABLE).written_by(file_date)
    return scored_rows(results, processed(lake, "drivers"), processed(lake, "constructors"),
                       processed(lake, "races"))


def rebuilt_scores(lake: Lakehouse, at: Column | None = None) -> DataFrame:
    """The scored table rebuilt in one pass over all stored results: rows a
    correction moved out of the top ten are absent."""
    scored = scored_rows(processed(lake, "results"), processed(lake, "drivers"),
                         processed(lake, "constructors"), processed(lake, "races"))
    return scored.withColumns({
        "created_date": at if at is not None else F.current_timestamp(),
        "updated_date": F.lit(None).cast("timestamp")})


def refresh_race_results(lake: Lakehouse, file_date: str):
    table = lake.table(RACE_RESULTS_TABLE)
    stats = upsert_all(table, race_results_source(lake, file_date), delivery=file_date)
    written = {file_date: table.written_by(file_date)}
    if control.read_log(lake, "season_ranges").isEmpty():
        written["earlier"] = table.read_stored()  # filled before its seasons were recorded
    for entry, rows in written.items():
        control.write_log_frame(lake, "season_ranges", entry,
                                rows.select("race_year", RACE_BUCKET).distinct())
    return stats


def touched_seasons(lake: Lakehouse, file_date: str) -> list:
    """The seasons of the races that a delivery wrote."""
    return touched_values(lake.table(RACE_RESULTS_TABLE).written_by(file_date), "race_year")


def season_rows(lake: Lakehouse, seasons: list) -> DataFrame:
    """All race results of some seasons, read from the partitions that hold them."""
    ranges = control.read_log(lake, "season_ranges").where(partition_filter("race_year", seasons))
    return lake.table(RACE_RESULTS_TABLE).read_stored().where(
        partition_filter(RACE_BUCKET, touched_values(ranges, RACE_BUCKET))
        & partition_filter("race_year", seasons))


def _refresh_standings(lake: Lakehouse, file_date: str, spec, build):
    rows = season_rows(lake, touched_seasons(lake, file_date))
    return upsert_all(lake.table(spec), build(rows), delivery=file_date)


def refresh_driver_standings(lake: Lakehouse, file_date: str):
    """Recompute the standings of every season the delivery touched, whole."""
    return _refresh_standings(lake, file_date, DRIVER_STANDINGS_TABLE, driver_standings_of)


def refresh_constructor_standings(lake: Lakehouse, file_date: str):
    return _refresh_standings(lake, file_date, CONSTRUCTOR_STANDINGS_TABLE,
                              constructor_standings_of)


def refresh_calculated_race_results(lake: Lakehouse, file_date: str):
    return upsert_columns(lake.table(CALCULATED_RACE_RESULTS_TABLE),
                          calculated_source(lake, file_date),
                          update=SCORE_UPDATES,
                          delivery=file_date)


def rebuild_calculated_race_results(lake: Lakehouse, target: Lakehouse | None = None) -> DataFrame:
    """Replace the scored table whole with a one-pass rebuild; returns it.

    ``target`` chooses the lakehouse written (default: the one read), so a
    rebuild can be compared with the incrementally kept table.
    """
    target = target or lake
    target.create_layers()
    table = target.table(CALCULATED_RACE_RESULTS_TABLE)
    rows = rebuilt_scores(lake).withColumn("inserted_by", F.lit(None).cast("string"))
    table.overwrite(rows)
    return table.read()


PRESENTATION_STEPS = (
    ("race_results", refresh_race_results),
    ("driver_standings", refresh_driver_standings),
    ("constructor_standings", refresh_constructor_standings),
    ("calculated_race_results", refresh_calculated_race_results),
)


def refresh_presentation_layer(lake: Lakehouse, file_date: str,
                               only: tuple[str, ...] | None = None) -> list[tuple]:
    """Refresh all four presentation tables, or ``only`` some, for one loaded delivery.

    The steps run in order, race_results first, since the standings read it;
    the first failure ends the refresh. Logs per table the rows upserted and the
    table size after.
    """
    lake.create_layers((feeds.PRESENTATION,))
    stats = {name: _run_step(lake, file_date, name, step) for name, step in PRESENTATION_STEPS
             if only is None or name in only}
    rows = [(file_date, name, done.source_rows, done.table_rows) for name, done in stats.items()]
    control.write_log(lake, "refresh_log", file_date, rows)
    return rows


def _run_step(lake: Lakehouse, file_date: str, name: str, step):
    try:
        return step(lake, file_date)
    except Exception as exc:
        raise RefreshError(f"refresh of {name} for delivery {file_date} failed: {exc}") from exc
