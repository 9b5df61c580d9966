"""Race strategy from laps and pit stops: pace freed of distance and tyre wear,
and attempts to pass the car ahead by stopping earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.laps import CAR, median_lap_time


def _laps_and_stops(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Laps and distinct stop laps (``stop_lap`` set) of each car in one table."""
    stops = (pit_stops.dropna(subset=[*CAR, "lap"]).select(*CAR, "lap").distinct()
             .withColumn("stop_lap", F.col("lap")))
    laps = lap_times.dropna(subset=[*CAR, "lap"]).select(*CAR, "lap", "position", "milliseconds")
    return laps.unionByName(stops, allowMissingColumns=True)


def _until_now(*order: str | Column):
    return Window.partitionBy(*CAR).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def clean_race_pace(lap_times: DataFrame, pit_stops: DataFrame, slow_factor: float = 1.3) -> DataFrame:
    """Each driver's own pace per race, with what one lap more of distance and one lap
    more on the same tyres add to a lap time.

    Least squares over all laps of a race but first laps, slow ones and those on or after
    a stop. Taking each driver's means off first leaves two unknowns a race, whose sums
    Spark adds up per driver and then per race. Races that can't tell distance from
    wear, such as those without stops, have no rows.
    """
    # a stop sorts after the lap it was made on, so that lap still counts as before it
    seen = _until_now("lap", F.col("stop_lap").isNotNull())
    on_lap = Window.partitionBy(*CAR, "lap")
    laps = (_laps_and_stops(lap_times, pit_stops)
            .withColumn("last_stop", F.coalesce(F.max("stop_lap").over(seen), F.lit(0)))
            .withColumn("stops_here", F.max("stop_lap").over(on_lap).isNotNull())
            .where(F.col("stop_lap").isNull() & (F.col("lap") > 1) & F.col("milliseconds").isNotNull()
                   & ~F.col("stops_here") & (F.col("last_stop") < F.col("lap") - 1))
            .join(median_lap_time(lap_times), CAR)
            .where(~(F.col("milliseconds") > F.lit(slow_factor) * F.col("median_ms")))
            .select(*CAR, F.col("lap").cast("double").alias("lap"),
                    (F.col("lap") - F.col("last_stop")).cast("double").alias("age"),
                    F.col("milliseconds").cast("double").alias("ms")))

    def spread(a: str, b: str) -> Column:
        return F.covar_pop(a, b) * F.count(F.lit(1))

    drivers = laps.groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("lap").alias("lap"), F.avg("age").alias("age"),
        F.avg("ms").alias("ms"), spread("lap", "lap").alias("ll"), spread("age", "age").alias("aa"),
        spread("lap", "age").alias("la"), spread("lap", "ms").alias("lm"), spread("age", "ms").alias("am"))
    # a window, not a join with the races' sums: laps are gone through once and no races are broadcast
    race = Window.partitionBy("race_id")
    sums = drivers.select(*CAR, "laps", "lap", "age", "ms",
                          *(F.sum(c).over(race).alias(c) for c in ("ll", "aa", "la", "lm", "am")))
    det = F.col("ll") * F.col("aa") - F.col("la") * F.col("la")
    fits = (sums.withColumn("det", det)
            # lap numbers are whole, so a solvable race is far above rounding errors
            .where(F.col("det") > 1e-10 * F.col("ll") * F.col("aa"))
            .select(*CAR, "laps", "lap", "age", "ms",
                    ((F.col("aa") * F.col("lm") - F.col("la") * F.col("am")) / F.col("det")).alias("distance_ms"),
                    ((F.col("ll") * F.col("am") - F.col("la") * F.col("lm")) / F.col("det")).alias("wear_ms")))
    pace = F.col("ms") - F.col("distance_ms") * F.col("lap") - F.col("wear_ms") * F.col("age")
    return fits.select(*CAR, "laps", pace.alias("pace_ms"), "distance_ms", "wear_ms")


def undercuts(lap_times: DataFrame, pit_stops: DataFrame, window: int = 5) -> DataFrame:
    """Every stop made right behind a car that stopped up to ``window`` laps later,
    whether it led past that car, and the time it won.

    Both are compared at the end of the lap after the rival's stop; attempts where either
    stops again by then, or has no position there, are left out. ``gain_ms`` is NULL
    where a lap time in between is missing.

    Only laps shortly before or after a stop can be part of an attempt, so the others are
    left out before cars are joined.
    """
    rows = _laps_and_stops(lap_times, pit_stops)
    # the stop after each lap, with the one after that: read from the last lap backwards
    following = F.lag("stop_lap").over(Window.partitionBy(*CAR).orderBy(F.col("lap").desc()))
    stops = rows.where(F.col("stop_lap").isNotNull()).select(
        *CAR, "lap", F.struct("stop_lap", following.alias("then")).alias("stop"))
    laps = rows.where(F.col("stop_lap").isNull()).drop("stop_lap")
    backwards = _until_now(F.col("lap").desc(), F.col("stop").isNotNull())
    to_date = _until_now("lap", F.col("stop").isNotNull())
    laps = (laps.unionByName(stops, allowMissingColumns=True)
            .withColumn("next", F.last("stop", ignorenulls=True).over(backwards))
            .select(*CAR, "lap", "position", "next", "stop",
                    F.max("stop.stop_lap").over(to_date).alias("last_stop"),
                    F.sum("milliseconds").over(to_date).alias("elapsed"),
                    F.count("milliseconds").over(to_date).alias("timed"))
            .where(F.col("stop").isNull() & F.col("position").isNotNull()).drop("stop"))

    tries = laps.where(F.col("next.stop_lap") == F.col("lap") + 1).alias("a")
    rivals = laps.where(F.col("next.stop_lap").between(F.col("lap") + 2, F.col("lap") + 1 + window))
    pairs = (tries.join(rivals.alias("b"), (F.col("a.race_id") == F.col("b.race_id"))
                        & (F.col("a.lap") == F.col("b.lap"))
                        & (F.col("a.position") - 1 == F.col("b.position")))
             .select(F.col("a.race_id").alias("race_id"), F.col("a.driver_id").alias("driver_id"),
                     F.col("b.driver_id").alias("rival_id"), F.col("a.next.stop_lap").alias("stop_lap"),
                     F.col("b.next.stop_lap").alias("rival_stop_lap"),
                     F.col("a.next.then").alias("again"), F.col("b.next.then").alias("rival_again"),
                     *(F.col(f"{car}.{c}").alias(f"{car}_{c}") for car in "ab" for c in ("elapsed", "timed")))
             .withColumn("end", F.col("rival_stop_lap") + 1)
             .where((F.col("again").isNull() | (F.col("again") > F.col("end")))
                    & (F.col("rival_again").isNull() | (F.col("rival_again") > F.col("end")))))

    def at_end(driver: str, name: str, since_stop: int) -> DataFrame:
        return laps.where(F.col("last_stop") >= F.col("lap") - since_stop).select("race_id", F.col("driver_id").alias(driver), F.col("lap").alias("end"),
                           *(F.col(c).alias(f"{name}_{c}") for c in ("position", "elapsed", "timed")))

    def took(car: str) -> Column:
        complete = F.col(f"{car}_end_timed") - F.col(f"{car}_timed") == F.col("end") - F.col("stop_lap") + 1
        # no timed lap before the stop: the sum so far is NULL and counts as 0
        return F.when(complete, F.col(f"{car}_end_elapsed") - F.coalesce(f"{car}_elapsed", F.lit(0)))

    return (pairs.join(at_end("driver_id", "a_end", window + 1), ["race_id", "driver_id", "end"])
            .join(at_end("rival_id", "b_end", 1), ["race_id", "rival_id", "end"])
            .select("race_id", "driver_id", "rival_id", "stop_lap", "rival_stop_lap",
                    (F.col("a_end_position") < F.col("b_end_position")).alias("worked"),
                    (took("b") - took("a")).alias("gain_ms")))
