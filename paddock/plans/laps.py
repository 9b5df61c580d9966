"""Lap and pit-stop analytics over the stored lap_times and pit_stops tables.

Per-car computations use windows partitioned by (race, driver): a car's laps
are sorted within one task, with running frames that stream instead of
buffering the group. "Least value per race" lookups are an aggregate joined
back, so a hot race is pre-aggregated and its join split by adaptive skew
handling rather than held in one window buffer; per (race, lap) groups,
which hold one row per car, use a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAR = ["race_id", "driver_id"]


def gap_to_leader_by_lap(lap_times: DataFrame) -> DataFrame:
    """Each car's elapsed time after each lap and its gap to the leader.

    elapsed_ms at lap L sums laps 1..L and is defined only when the car has
    a timed row for every one of those laps (keys are unique, so the running
    count of timed laps equals L exactly then).
    """
    laps = lap_times.where(F.col("lap") >= 1).select(*CAR, "lap", "milliseconds")
    running = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = laps.select(
        *CAR, "lap",
        F.sum("milliseconds").over(running).cast("long").alias("elapsed_ms"),
        F.count("milliseconds").over(running).alias("timed"))
    defined = cum.where(F.col("timed") == F.col("lap")).drop("timed")
    # one row per car at each (race, lap): the leader is a window minimum
    # there, so the running sums are computed once, not joined back
    lead = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return defined.select(*CAR, "lap", "elapsed_ms", (F.col("elapsed_ms") - lead).alias("gap_ms"))


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The least lap time of each race and every driver who set it (earliest lap)."""
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    best = timed.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    hits = timed.join(best, ["race_id", "milliseconds"])
    return hits.groupBy(*CAR).agg(F.min("lap").alias("lap"), F.first("milliseconds")
                                  .alias("milliseconds")).select(*CAR, "lap", "milliseconds")


def lap_time_stats(lap_times: DataFrame) -> DataFrame:
    """Laps, timed laps, best, total, mean and sample spread per car and race."""
    ms = F.col("milliseconds")
    return lap_times.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count(ms).alias("timed_laps"),
        F.min(ms).alias("best_ms"),
        F.sum(ms).cast("long").alias("total_ms"),
        F.avg(ms).alias("mean_ms"),
        F.stddev_samp(ms).alias("stddev_ms"))


def median_lap_time(lap_times: DataFrame) -> DataFrame:
    """Exact median lap time per car and race (mean of the two middle values
    for an even count). The exact percentile keeps a count per distinct
    value, so its memory is bounded by the range of lap times, not laps."""
    return (lap_times.where(F.col("milliseconds").isNotNull()).groupBy(*CAR)
            .agg(F.percentile(F.col("milliseconds"), F.lit(0.5)).alias("median_ms")))


def position_changes(lap_times: DataFrame) -> DataFrame:
    """Change of running position from lap L-1 to lap L; a gain is positive."""
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    rows = lap_times.select(
        *CAR, "lap", "position",
        F.lag("lap").over(by_lap).alias("prev_lap"),
        F.lag("position").over(by_lap).alias("prev_position"))
    kept = rows.where((F.col("lap") > 1) & F.col("position").isNotNull()
                      & (F.col("prev_lap") == F.col("lap") - 1)
                      & F.col("prev_position").isNotNull())
    return kept.select(*CAR, "lap", "position",
                       (F.col("prev_position") - F.col("position")).alias("change"))


def places_gained_per_race(changes: DataFrame) -> DataFrame:
    """Places gained lap by lap in each race, moves and drivers moving."""
    gain = F.col("change")
    return changes.groupBy("race_id").agg(
        F.coalesce(F.sum(F.when(gain > 0, gain)), F.lit(0)).cast("long").alias("places_gained"),
        F.count_if(gain > 0).alias("moves"),
        F.countDistinct("driver_id").alias("drivers"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Stops, total and fastest stop time and last stop lap per car and race."""
    ms = F.col("milliseconds")
    return pit_stops.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(ms).cast("long").alias("total_ms"),
        F.min(ms).alias("fastest_ms"),
        F.max("lap").alias("last_lap"))


def fastest_pit_stops_by_season(pit_stops: DataFrame, races: DataFrame, k: int = 10) -> DataFrame:
    """Stops ranked by time within their season, ranks up to ``k`` (ties kept).

    ``rank() <= k`` is planned as a window group limit, so each task keeps
    only its own top k per season before the shuffle.
    """
    stops = (pit_stops.where(F.col("milliseconds").isNotNull())
             .join(races.select("race_id", "race_year"), "race_id"))
    ranked = stops.withColumn(
        "rank", F.rank().over(Window.partitionBy("race_year").orderBy("milliseconds")))
    return ranked.where(F.col("rank") <= k).select(
        "race_year", "race_id", "driver_id", "stop", "milliseconds", "rank")


def stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops: lap L is in stint 1 + (distinct stop laps < L).

    Laps and stop laps of a car are merged into one ordered sequence (a stop
    sorting after a lap of the same number), so a running count of stops
    gives each lap its stint without pairing laps with stops.
    """
    stop_laps = (pit_stops.where(F.col("lap").isNotNull()).select(*CAR, "lap").distinct()
                 .select(*CAR, "lap", F.lit(None).cast("int").alias("milliseconds"),
                         F.lit(1).alias("is_stop")))
    laps = lap_times.select(*CAR, "lap", "milliseconds", F.lit(0).alias("is_stop"))
    seq = Window.partitionBy(*CAR).orderBy("lap", "is_stop").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = laps.unionByName(stop_laps).withColumn(
        "stint", (F.lit(1) + F.sum("is_stop").over(seq)).cast("int"))
    return (tagged.where(F.col("is_stop") == 0).groupBy(*CAR, "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms")))


def pit_stop_lap_loss(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """What each stop cost: the lap with the stop less the car's median lap in
    that race. NULL where that lap has no time; several stops on one lap each
    show the whole loss of the lap."""
    stops = pit_stops.select(*CAR, "stop", "lap")
    laps = lap_times.select(*CAR, "lap", F.col("milliseconds").alias("lap_ms"))
    return (stops.join(laps, [*CAR, "lap"], "left").join(median_lap_time(lap_times), CAR, "left")
            .select(*CAR, "stop", "lap", "lap_ms", "median_ms",
                    (F.col("lap_ms") - F.col("median_ms")).alias("loss_ms")))


def overtakes_per_driver(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Cars each driver overtook on track, and cars that overtook them.

    A car is compared with others on a lap only if its position is known there
    and on the lap before, and it stopped on neither. The cars of one lap of a
    race (one row each) are compared in place, so no pairs become rows.
    """
    stops = (pit_stops.where(F.col("lap").isNotNull()).select(*CAR, "lap").distinct()
             .withColumn("stopped", F.lit(True)))
    by_lap = Window.partitionBy(*CAR).orderBy("lap")
    laps = (lap_times.select(*CAR, "lap", "position").join(stops, [*CAR, "lap"], "left")
            .select(*CAR, "lap", F.when(F.col("stopped").isNull(), F.col("position")).alias("now"))
            .select("*", F.when(F.lag("lap").over(by_lap) == F.col("lap") - 1,
                                F.lag("now").over(by_lap)).alias("before")))
    fair = F.col("now").isNotNull() & F.col("before").isNotNull()
    car = F.struct("driver_id", F.when(fair, F.col("before")).alias("before"),
                   F.when(fair, F.col("now")).alias("now"))

    def passed(ahead, behind):
        """``behind`` on the lap before, in front of ``ahead`` now."""
        return (behind["before"] > ahead["before"]) & (behind["now"] < ahead["now"])

    counted = F.transform("cars", lambda a: F.struct(
        a["driver_id"].alias("driver_id"),
        F.size(F.filter("cars", lambda b: passed(b, a))).alias("made"),
        F.size(F.filter("cars", lambda b: passed(a, b))).alias("suffered")))
    return (laps.groupBy("race_id", "lap").agg(F.collect_list(car).alias("cars"))
            .select("race_id", F.inline(counted))
            .groupBy(*CAR).agg(F.sum("made").alias("made"), F.sum("suffered").alias("suffered")))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The least lap time ever set at each circuit and every lap that set it."""
    laps = (lap_times.where(F.col("milliseconds").isNotNull())
            .join(races.select("race_id", "circuit_id", "race_year"), "race_id"))
    record = laps.groupBy("circuit_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(record, ["circuit_id", "milliseconds"]).select(
        "circuit_id", "race_id", "race_year", "driver_id", "lap", "milliseconds")


def slow_laps(lap_times: DataFrame, factor: float = 1.3) -> DataFrame:
    """Laps slower than ``factor`` times the car's own median in that race."""
    med = median_lap_time(lap_times)
    laps = lap_times.join(med, CAR)
    slow = laps.where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
    return slow.select(*CAR, "lap", "milliseconds",
                       (F.col("milliseconds") / F.col("median_ms")).alias("ratio"))


def approx_lap_time_quantiles(lap_times: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile lap time per race, each an actual lap
    time within ``1/accuracy`` of the rows in rank (exact for small races).
    A mergeable sketch per race: partial sketches per task, one merge."""
    timed = lap_times.where(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy("race_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("race_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_drivers_per_season(lap_times: DataFrame, races: DataFrame,
                                       rsd: float = 0.01) -> DataFrame:
    """Distinct drivers turning laps per season by HyperLogLog++ (relative
    standard deviation ``rsd``), with the exact lap count."""
    laps = lap_times.select("race_id", "driver_id").join(
        races.select("race_id", "race_year"), "race_id")
    return laps.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).alias("drivers"),
        F.count(F.lit(1)).alias("laps"))
