"""Checks a data team runs after loads and refreshes: duplicate keys, rows
per race or season, orphans the joins drop, stale scores, delivery profiles
and the per-delivery logs the pipeline keeps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock import feeds
from paddock.feeds import CALCULATED_RACE_RESULTS_TABLE, FEED_ORDER, FEEDS, RESULTS_TABLE
from paddock.lakehouse import Lakehouse, touched_values
from paddock.operators import keys
from paddock.plans import control
from paddock.plans.restate import standing_at

# Key of each feed whose conflicting rows a delivery profile reports.
PROFILE_KEYS = {
    "circuits": ("circuitId",),
    "races": ("raceId",),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "results": ("raceId", "driverId"),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
    "qualifying": ("qualifyId", "raceId"),
}


def duplicate_key_audit(results: DataFrame) -> DataFrame:
    """(race, driver) pairs held by more than one stored result row."""
    return keys.duplicate_key_audit(results, ["race_id", "driver_id"])


def results_per_race(results: DataFrame) -> DataFrame:
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("result_rows"))


def latest_races(results: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest race ids with their row counts (a top-k, not a sort
    of everything)."""
    return results_per_race(results).orderBy(F.col("race_id").desc()).limit(k)


def latest_standings_seasons(driver_standings: DataFrame, k: int = 5) -> DataFrame:
    return (driver_standings.groupBy("race_year").agg(F.count(F.lit(1)).alias("drivers"))
            .orderBy(F.col("race_year").desc()).limit(k))


def one_season_standings(driver_standings: DataFrame, race_year: int = 2020) -> DataFrame:
    return (driver_standings.where(F.col("race_year") == race_year)
            .orderBy("rank", "driver_name"))


def preview(table: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return table.limit(n)


def stale_scores_audit(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Scored rows that a later correction made stale: their key has no
    rebuilt row, or their position matches none of the rebuilt rows."""
    key = ["driver_id", "race_id"]
    rebuilt_positions = rebuilt.select(*key, "position").distinct()
    stale = incremental.join(rebuilt_positions, key + ["position"], "left_anti")
    least = rebuilt.groupBy(*key).agg(F.min("position").alias("rebuilt_position"))
    return stale.join(least, key, "left").select(*key, "position", "points", "rebuilt_position")


def orphan_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                   drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Stored results that the presentation joins drop, with what is missing
    (race, circuit, driver, constructor; circuit checked only for a found race)."""
    r = races.select("race_id", "circuit_id", F.lit(True).alias("race_found"))
    c = circuits.select("circuit_id", F.lit(True).alias("circuit_found"))
    d = drivers.select("driver_id", F.lit(True).alias("driver_found"))
    t = constructors.select("constructor_id", F.lit(True).alias("team_found"))
    joined = (results.select("result_id", "race_id", "driver_id", "constructor_id")
              .join(r, "race_id", "left").join(c, "circuit_id", "left")
              .join(d, "driver_id", "left").join(t, "constructor_id", "left"))
    race_ok = F.col("race_found").isNotNull()
    missing = F.concat_ws(
        ",",
        F.when(~race_ok, F.lit("race")),
        F.when(race_ok & F.col("circuit_found").isNull(), F.lit("circuit")),
        F.when(F.col("driver_found").isNull(), F.lit("driver")),
        F.when(F.col("team_found").isNull(), F.lit("constructor")))
    return (joined.withColumn("missing", missing).where(F.col("missing") != "")
            .select("result_id", "race_id", "driver_id", "constructor_id", "missing"))


def classification_check(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Stored results that disagree with the lap times of their race: laps
    driven, total time or finishing place (most laps first, then least time).

    Races without stored laps are left out. ``failed`` lists the failed checks.
    """
    ms = F.col("milliseconds")
    driven = lap_times.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"),
        F.when(F.count(ms) == F.count(F.lit(1)), F.sum(ms)).cast("long").alias("lap_ms"))
    rows = (results.select("result_id", "race_id", "driver_id", "position", "laps", "milliseconds")
            .join(driven.select("race_id").distinct(), "race_id", "left_semi")
            .join(driven, ["race_id", "driver_id"], "left")
            .withColumn("lap_rows", F.coalesce("lap_rows", F.lit(0).cast("long"))))
    classified = F.col("position").isNotNull()
    # unclassified cars sort last, so they never push a classified one back
    place = F.rank().over(Window.partitionBy("race_id").orderBy(
        classified.desc(), F.col("lap_rows").desc(), F.col("lap_ms").asc_nulls_last()))
    placed = rows.withColumn("computed_position", F.when(classified, place))
    failed = F.concat_ws(
        ",",
        F.when(~F.col("laps").eqNullSafe(F.col("lap_rows")), F.lit("laps")),
        F.when(ms.isNotNull() & ~ms.eqNullSafe(F.col("lap_ms")), F.lit("time")),
        F.when(F.col("position") != F.col("computed_position"), F.lit("position")))
    return placed.withColumn("failed", failed).where(F.col("failed") != "").select(
        "result_id", "race_id", "driver_id", "position", "computed_position", "lap_rows",
        "lap_ms", "failed")


def season_points_scale_audit(results: DataFrame, races: DataFrame) -> DataFrame:
    """The points each finishing place earned per season, in how many races,
    and their ratio to the place's usual points (0.5 for a halved race)."""
    scored = (results.where(F.col("position").isNotNull() & F.col("points").isNotNull())
              .join(races.select("race_id", "race_year"), "race_id")
              .groupBy("race_year", "position", "points")
              .agg(F.countDistinct("race_id").alias("races")))
    usual = F.max(F.struct("races", "points")).over(
        Window.partitionBy("race_year", "position"))["points"]
    return scored.withColumn("usual_points", usual).withColumn(
        "ratio", F.try_divide("points", "usual_points"))


def driver_nationality_drift(drivers: DataFrame) -> DataFrame:
    """Changes of a driver's nationality text from one delivery to the next that
    lists the driver, and whether only case or white space changed. Where a
    delivery gives several texts, the least counts."""
    listed = drivers.groupBy(F.col("driverId").alias("driver_id"), "file_date").agg(
        F.min("nationality").alias("new_nationality"))
    order = Window.partitionBy("driver_id").orderBy("file_date")
    pairs = listed.select(
        "*", F.lag("file_date").over(order).alias("previous_file_date"),
        F.lag("new_nationality").over(order).alias("old_nationality"))

    def plain(name: str):
        return F.lower(F.regexp_replace(name, r"(?U)\s+", ""))

    return (pairs.where(F.col("previous_file_date").isNotNull()
                        & ~F.col("old_nationality").eqNullSafe(F.col("new_nationality")))
            .select("driver_id", "file_date", "previous_file_date", "old_nationality",
                    "new_nationality",
                    F.coalesce(plain("old_nationality") == plain("new_nationality"), F.lit(False))
                    .alias("format_only")))


def delivery_profile(feed: str, rows: DataFrame) -> DataFrame:
    """Rows, repeated rows, NULL-key rows and conflicting keys per delivery.

    The feed is read and shuffled once, by key: its rows are then counted per
    distinct row and those per key where they are, and only sums per delivery
    are shuffled again.
    """
    key = PROFILE_KEYS[feed]
    no_key = keys.any_null(key)
    per_key = (rows.repartition("file_date", *key).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file_date", *key)
               .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions")))
    return per_key.groupBy("file_date").agg(
        F.lit(feed).alias("table_name"),
        F.sum("n").alias("row_count"),
        (F.sum("n") - F.sum("versions")).alias("repeated_rows"),
        F.sum(F.when(no_key, F.col("n")).otherwise(0)).alias("null_key_rows"),
        F.count_if(~no_key & (F.col("versions") > 1)).alias("conflicting_keys"))


def delivery_quality_report(source) -> DataFrame:
    """Profile every delivery of every feed before anything is loaded."""
    return reduce(DataFrame.unionByName,
                  [delivery_profile(f, source.feed(f)) for f in FEED_ORDER])


def describe_layers(lake: Lakehouse) -> DataFrame:
    """Tables of the processed and presentation layers with row counts,
    listed from the catalog after (re)declaring each stored table there."""
    spark = lake.spark
    specs = [f.table for f in FEEDS.values()] + list(feeds.PRESENTATION_TABLES)
    lake.create_layers()
    for spec in specs:
        lake.register(spec)
    counts = []
    for layer in (feeds.PROCESSED, feeds.PRESENTATION):
        for t in spark.catalog.listTables(lake.database(layer)):
            counts.append(spark.table(f"`{lake.database(layer)}`.`{t.name}`")
                          .agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(layer).alias("layer"),
                                  F.lit(t.name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def load_log(lake: Lakehouse) -> DataFrame:
    return control.read_log(lake, "feed_loads")


def refresh_log(lake: Lakehouse) -> DataFrame:
    return control.read_log(lake, "refresh_log")


def scored_rows_per_delivery(lake: Lakehouse, source) -> DataFrame:
    """Per delivery: scored rows it brought, the scored table's size after it, and
    the size that a rebuild would have had then.

    The last is worked out afterwards, from the results that each delivery wrote (a
    row counts until the delivery that overwrote it) and the snapshots in ``source``.
    """
    log = control.read_log(lake, "refresh_log").where(
        F.col("table_name") == CALCULATED_RACE_RESULTS_TABLE.name)
    stood = (standing_at(lake.table(RESULTS_TABLE), touched_values(log, "file_date"))
             .where(F.col("position").between(1, 10)).withColumn("file_date", F.col("as_of")))
    for feed, column in (("races", "race_id"), ("drivers", "driver_id"), ("constructors", "constructor_id")):
        listed = source.feed(feed).select(F.col(FEEDS[feed].raw_key[0]).alias(column), "file_date")
        stood = stood.join(listed, [column, "file_date"], "left_semi")
    rebuilt = stood.groupBy("file_date").agg(F.count("*").alias("rebuild_rows"))
    return log.join(rebuilt, "file_date", "left").select(
        "file_date", F.col("source_rows").alias("batch_rows"), "table_rows",
        F.coalesce("rebuild_rows", F.lit(0).cast("long")).alias("rebuild_rows"))


def results_change_log(lake: Lakehouse) -> DataFrame:
    return control.read_log(lake, "results_change_log")
