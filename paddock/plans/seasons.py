"""Race and season analytics over presentation race_results and the
processed results, races, drivers and qualifying tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import lap_time_text_to_ms
from paddock.plans.presentation import constructor_standings_of, driver_standings_of


def race_winners(race_results: DataFrame) -> DataFrame:
    return race_results.where(F.col("position") == 1).select(
        "race_id", "race_year", "race_name", "race_date", "driver_id", "driver_name", "team",
        "race_time")


def driver_season_standings(race_results: DataFrame) -> DataFrame:
    """Who led each season, in one pass over all race results."""
    return driver_standings_of(race_results)


def constructor_season_standings(race_results: DataFrame) -> DataFrame:
    return constructor_standings_of(race_results)


def season_champions(driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Rank-one drivers and teams of each season, tied leaders included."""
    drivers = driver_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"),
        F.col("driver_nationality").alias("nationality"), "total_points", "wins")
    teams = constructor_standings.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("team").alias("name"),
        F.lit(None).cast("string").alias("nationality"), "total_points", "wins")
    return drivers.unionByName(teams)


def champions_by_points_scale(results: DataFrame, races: DataFrame, scale: DataFrame) -> DataFrame:
    """Champion drivers of every season under the points scale of every season, and
    whether the title changes hands by it.

    ``scale`` is what :func:`paddock.plans.audits.season_points_scale_audit` returns; places
    it doesn't list earn nothing. Places are counted per driver and season first, so
    what meets the scales no longer grows with the races. Tied champions all appear.
    """
    # every driver also has one finish in a place apart (listed = false), worth 0 in every
    # scale, so that drivers without a listed place still have a total
    places = (results.where(F.col("driver_id").isNotNull())
              .join(races.select("race_id", "race_year"), "race_id")
              .groupBy("race_year", "driver_id", "position").agg(F.count(F.lit(1)).alias("n")))
    apart = places.select("race_year", "driver_id").distinct().select(
        "*", F.lit(False).alias("listed"), F.lit(0).alias("position"), F.lit(1).cast("long").alias("n"))
    worth = scale.select(F.col("race_year").alias("scale_year"), F.lit(True).alias("listed"),
                         "position", "usual_points").distinct()
    nothing = scale.select(F.col("race_year").alias("scale_year"), F.lit(False).alias("listed"),
                           F.lit(0).alias("position"), F.lit(0.0).alias("usual_points")).distinct()
    totals = (places.withColumn("listed", F.lit(True)).unionByName(apart)
              .join(worth.unionByName(nothing), ["listed", "position"])
              .groupBy("race_year", "scale_year", "driver_id")
              .agg(F.sum(F.col("n") * F.col("usual_points")).alias("points")))
    first = F.rank().over(Window.partitionBy("race_year", "scale_year").orderBy(F.desc("points")))
    best = totals.withColumn("place", first).where(F.col("place") == 1).drop("place")
    own = F.max(F.col("scale_year") == F.col("race_year")).over(
        Window.partitionBy("race_year", "driver_id"))
    return best.select("race_year", "scale_year", "driver_id", "points", (~own).alias("changed"))


def _pos(lo: int, hi: int):
    return F.col("position").between(lo, hi)


def driver_career_summary(race_results: DataFrame) -> DataFrame:
    """Starts, wins, podiums, classified finishes, points and span per driver;
    the name is the one on the latest race (greatest race_id on a tie)."""
    return race_results.groupBy("driver_id").agg(
        F.max_by("driver_name", F.struct("race_date", "race_id")).alias("driver_name"),
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(_pos(1, 3)).alias("podiums"),
        F.count("position").alias("classified"),
        F.sum("points").alias("total_points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"))


def constructor_season_summary(race_results: DataFrame) -> DataFrame:
    return race_results.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("position").alias("classified"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(_pos(1, 3)).alias("podiums"),
        F.sum("points").alias("total_points"),
        F.countDistinct("driver_id").alias("drivers"))


def championship_progression(race_results: DataFrame) -> DataFrame:
    """Each driver's running points total through the season, race by race
    (races ordered by date, then id; NULL points count as 0)."""
    order = Window.partitionBy("race_year", "driver_id").orderBy("race_date", "race_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return race_results.select(
        "race_year", "race_id", "race_date", "driver_id",
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).over(order).alias("points_to_date"))


def championship_leader_by_race(race_results: DataFrame) -> DataFrame:
    """The championship leader(s) after every race of each season.

    A driver's total stands until the driver's next race, so it is carried over
    the races in between; a season's races are few, which bounds the rows this
    adds. Totals may also fall, where points are taken away.
    """
    totals = championship_progression(race_results)
    calendar = totals.select("race_year", "race_id", "race_date").distinct().select(
        "race_year", "race_id",
        F.row_number().over(Window.partitionBy("race_year").orderBy("race_date", "race_id")).alias("seq"),
        F.count(F.lit(1)).over(Window.partitionBy("race_year")).cast("int").alias("last_seq"))
    following = F.lead("seq").over(Window.partitionBy("race_year", "driver_id").orderBy("seq"))
    carried = (totals.join(calendar, ["race_year", "race_id"])
               .select("race_year", "driver_id", "points_to_date", "seq",
                       F.coalesce(following - 1, "last_seq").alias("until"))
               .select("race_year", "driver_id", "points_to_date",
                       F.explode(F.sequence("seq", "until")).alias("seq")))
    best = carried.groupBy("race_year", "seq").agg(F.max("points_to_date").alias("points_to_date"))
    leaders = carried.join(best, ["race_year", "seq", "points_to_date"])
    return leaders.join(calendar, ["race_year", "seq"]).select(
        "race_year", "race_id", "driver_id", "points_to_date")


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season and team, how often each driver of a team-mate pair
    finished ahead of the other (lower position_order)."""
    rows = (results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()
                          & F.col("position_order").isNotNull())
            .join(races.select("race_id", "race_year"), "race_id"))
    per_car = rows.groupBy("race_year", "race_id", "driver_id").agg(
        F.min(F.struct("position_order", "constructor_id")).alias("best"))
    cars = per_car.select("race_year", "race_id", "driver_id",
                          F.col("best.position_order").alias("po"),
                          F.col("best.constructor_id").alias("constructor_id"))
    a, b = cars.alias("a"), cars.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    return pairs.groupBy(
        F.col("a.race_year").alias("race_year"), F.col("a.constructor_id").alias("constructor_id"),
        F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.po") < F.col("b.po")).alias("a_ahead"),
        F.count_if(F.col("b.po") < F.col("a.po")).alias("b_ahead"))


def grid_to_finish_gain(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = (results.where((F.col("grid") > 0) & F.col("position").isNotNull()
                          & F.col("driver_id").isNotNull())
            .join(races.select("race_id", "race_year"), "race_id"))
    gain = F.col("grid") - F.col("position")
    return rows.groupBy("race_year", "driver_id").agg(
        F.count(F.lit(1)).alias("starts"), F.avg(gain).alias("avg_gain"),
        F.max(gain).alias("best_gain"))


def pole_to_win_conversion(results: DataFrame, races: DataFrame) -> DataFrame:
    poles = (results.where(F.col("grid") == 1)
             .join(races.select("race_id", "race_year"), "race_id"))
    agg = poles.groupBy("race_year").agg(
        F.countDistinct("race_id").alias("poles"),
        F.countDistinct(F.when(F.col("position") == 1, F.col("race_id"))).alias("converted"))
    return agg.withColumn("rate", F.col("converted") / F.col("poles"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Best session time per entry and its gap to the race's fastest car."""
    best = qualifying.select(
        "qualify_id", "race_id", "driver_id",
        F.least(lap_time_text_to_ms(F.col("q1")), lap_time_text_to_ms(F.col("q2")),
                lap_time_text_to_ms(F.col("q3"))).alias("best_ms"))
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id").select(
        "qualify_id", "race_id", "driver_id", "best_ms", "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"))


def nationality_season_points(race_results: DataFrame) -> DataFrame:
    """Points per season and driver nationality, with nationality text
    trimmed of surrounding white space and upper-cased."""
    nat = F.upper(F.regexp_replace("driver_nationality", r"^\s+|\s+$", ""))
    rows = race_results.where(F.col("driver_nationality").isNotNull()).withColumn(
        "nationality", nat)
    return rows.groupBy("race_year", "nationality").agg(
        F.countDistinct("driver_id").alias("drivers"), F.sum("points").alias("total_points"))


def driver_age_at_first_win(race_results: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each winner's first win (earliest date, then least race id) and age."""
    first = (race_results.where(F.col("position") == 1).groupBy("driver_id")
             .agg(F.min(F.struct(F.col("race_date").isNull(), "race_date", "race_id")).alias("w")))
    joined = first.join(drivers.select("driver_id", "birth_date"), "driver_id", "left")
    w, b = F.col("w.race_date"), F.col("birth_date")
    # whole years completed, truncated toward zero (a date before the birth
    # date gives minus the whole years between them)
    w_day = F.month(w) * 100 + F.dayofmonth(w)
    b_day = F.month(b) * 100 + F.dayofmonth(b)
    age = (F.year(w) - F.year(b)
           - F.when((w >= b) & (w_day < b_day), 1).otherwise(0)
           + F.when((w < b) & (w_day > b_day), 1).otherwise(0))
    return joined.select("driver_id", w.alias("first_win_date"),
                         F.col("w.race_id").alias("first_win_race"), "birth_date",
                         age.cast("int").alias("age_years"))


def driver_circuit_record(race_results: DataFrame, races: DataFrame) -> DataFrame:
    rows = race_results.join(races.select("race_id", "circuit_id"), "race_id")
    return rows.groupBy("driver_id", "circuit_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum("points").alias("total_points"),
        F.min("position").alias("best_position"))
