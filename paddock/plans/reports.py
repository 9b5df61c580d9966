"""Cross-era dominance reports over the scored top-ten table.

Every report counts scored rows (``total_races``: top-ten finishes, not
starts; each car of a team counts), sums and averages ``calculated_points``
per driver or team name (exact text; a NULL name is one group). Lists are
sorted by total points while ranks go by average points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIVER = "driver_name"
TEAM = "team_name"


def dominance_groups(scored: DataFrame, name: str, min_races: int,
                     first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Groups with at least ``min_races`` scored rows (unsorted).

    With a span of seasons, only rows inside it count, the minimum included.
    """
    rows = scored
    if first_year is not None:
        rows = rows.where(F.col("race_year") >= first_year)
    if last_year is not None:
        rows = rows.where(F.col("race_year") <= last_year)
    agg = rows.groupBy(name).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))
    return agg.where(F.col("total_races") >= min_races)


def dominance(scored: DataFrame, name: str, min_races: int,
              first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Groups with at least ``min_races`` scored rows, by total points."""
    return (dominance_groups(scored, name, min_races, first_year, last_year)
            .orderBy(F.col("total_points").desc()))


def ranked(scored: DataFrame, name: str, min_races: int, rank_name: str) -> DataFrame:
    """``dominance`` plus the rank by average points (ties share, gaps follow).

    Competitors are ranked within bands of a tenth of a point, and each band
    starts after those above it. Scores run from 1 to 10, so there are under a
    hundred bands, and no task orders all competitors.
    """
    groups = dominance_groups(scored, name, min_races).withColumn(
        "band", F.floor(F.col("avg_points") * 10))
    above = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = groups.groupBy("band").agg(F.count(F.lit(1)).alias("size")).select(
        "band", F.coalesce(F.sum("size").over(above), F.lit(0)).alias("ahead"))
    within = F.rank().over(Window.partitionBy("band").orderBy(F.col("avg_points").desc()))
    return (groups.withColumn("within", within).join(bands, "band")
            .withColumn(rank_name, (F.col("ahead") + F.col("within")).cast("int"))
            .drop("band", "within", "ahead").orderBy(F.col("total_points").desc()))


def dominant_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return dominance(scored, DRIVER, min_races)


def dominant_drivers_period(scored: DataFrame, min_races: int = 50, first_year: int = 2011,
                            last_year: int = 2020) -> DataFrame:
    return dominance(scored, DRIVER, min_races, first_year, last_year)


def dominant_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return dominance(scored, TEAM, min_races)


def dominant_teams_period(scored: DataFrame, min_races: int = 100, first_year: int = 2011,
                          last_year: int = 2020) -> DataFrame:
    return dominance(scored, TEAM, min_races, first_year, last_year)


def ranked_drivers(scored: DataFrame, min_races: int = 50) -> DataFrame:
    return ranked(scored, DRIVER, min_races, "driver_rank")


def ranked_teams(scored: DataFrame, min_races: int = 100) -> DataFrame:
    return ranked(scored, TEAM, min_races, "team_rank")


def season_figures(scored: DataFrame, selected: DataFrame, name: str) -> DataFrame:
    """Per-season figures of the selected names, no per-season minimum."""
    rows = scored.where(F.col(name).isNotNull()).join(selected.select(name), name, "left_semi")
    agg = rows.groupBy("race_year", name).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))
    return agg.orderBy("race_year", F.col("avg_points").desc())


def top_driver_seasons(scored: DataFrame, top: int = 10, min_races: int = 50) -> DataFrame:
    chosen = ranked_drivers(scored, min_races).where(F.col("driver_rank") <= top)
    return season_figures(scored, chosen, DRIVER)


def elite_driver_seasons(scored: DataFrame, top: int = 10, min_avg: float = 9,
                         min_races: int = 50) -> DataFrame:
    chosen = ranked_drivers(scored, min_races).where(
        (F.col("driver_rank") <= top) & (F.col("avg_points") >= min_avg))
    return season_figures(scored, chosen, DRIVER)


def top_team_seasons(scored: DataFrame, top: int = 5, min_races: int = 100) -> DataFrame:
    chosen = ranked_teams(scored, min_races).where(F.col("team_rank") <= top)
    return season_figures(scored, chosen, TEAM)
