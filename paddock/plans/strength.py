"""How good drivers are apart from their cars, from who beat whom in every race.

Each driver has a number and each car (a team in one season) another. The one
with the greater sum of both is the likelier to finish ahead: a logistic model of
duels, whose numbers are pulled towards 0 so that they are unique. Drivers who
changed teams tell the two apart, across eras that never raced each other.
"""

from __future__ import annotations

from math import sqrt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import shared_root

ENTITY = ["kind", "id", "race_year"]


def _driver(prefix: str) -> Column:
    return F.struct(F.lit("driver").alias("kind"), F.col(f"{prefix}.driver_id").alias("id"),
                    F.lit(None).cast("int").alias("race_year"))


def _car(prefix: str) -> Column:
    return F.struct(F.lit("car").alias("kind"), F.col(f"{prefix}.constructor_id").alias("id"),
                    F.col(f"{prefix}.race_year").alias("race_year"))


def duels(results: DataFrame, races: DataFrame) -> DataFrame:
    """How often each driver and car finished ahead of each other driver and car.

    Two classified results of one race are a duel, if drivers and places differ. A
    race pairs only its own field, and tasks add up equal pairs before the shuffle, so a
    season leaves about as many rows as it has results.
    """
    rows = (results.select("race_id", "driver_id", "constructor_id", "position").dropna()
            .join(races.select("race_id", "race_year"), "race_id"))
    won, lost = rows.alias("won"), rows.alias("lost")
    pairs = won.join(lost, (F.col("won.race_id") == F.col("lost.race_id"))
                     & (F.col("won.position") < F.col("lost.position"))
                     & (F.col("won.driver_id") != F.col("lost.driver_id")))
    return pairs.groupBy(
        _driver("won").alias("winner"), _car("won").alias("winning_car"),
        _driver("lost").alias("loser"), _car("lost").alias("losing_car")).agg(
        F.count(F.lit(1)).alias("n"))


def driver_and_car_strength(results: DataFrame, races: DataFrame) -> DataFrame:
    """Duels and strength of every driver and car with a duel; a strength of 2 wins
    two duels of three against one of 1, all else being equal.

    Spark sums the gradients of the fit over the duels. Held whole are only the
    model's coefficients, one number per driver and car. Results without a driver, team
    or place, or of an unknown race, don't count; without duels there are no rows.
    """
    spark = results.sparkSession
    shared_root(spark)
    fought = duels(results, races).checkpoint()
    sides = ["winner", "winning_car", "loser", "losing_car"]
    entities = (fought.select("n", F.explode(F.array_distinct(F.array(*sides))).alias("entity"))
                .groupBy("entity").agg(F.sum("n").alias("duels"))
                .withColumn("index", F.row_number().over(Window.orderBy("entity")) - 1)
                .checkpoint())
    size, total = entities.count(), fought.agg(F.sum("n")).first()[0]
    if not size:
        return _strengths(entities, F.lit(None).cast("double"))

    # the optimiser stops at a fixed gradient of the mean loss; features scaled by the
    # root of the number of duels keep that exact however many there are
    scale = sqrt(total)

    @F.udf(VectorUDT())
    def vector(plus, minus):
        values = dict.fromkeys(plus, scale)
        for i in minus:
            values[i] = values.get(i, 0.0) - scale
        return Vectors.sparse(size, values)

    rows = fought
    for side in sides:
        rows = rows.join(entities.select(F.col("entity").alias(side), F.col("index").alias(f"{side}_at")), side)
    ahead, behind = F.array("winner_at", "winning_car_at"), F.array("loser_at", "losing_car_at")
    # each duel is told from both sides, half a time each, so that both outcomes occur
    told = rows.select((F.col("n") / 2).alias("weight"), F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), ahead.alias("plus"), behind.alias("minus")),
        F.struct(F.lit(0.0).alias("label"), behind.alias("plus"), ahead.alias("minus")))))
    model = LogisticRegression(
        weightCol="weight", fitIntercept=False, standardization=False, regParam=1.0,
        maxIter=2000, tol=1e-12).fit(told.select("label", "weight", vector("plus", "minus").alias("features")))
    alone = entities.withColumn("features", vector(F.array("index"), F.array().cast("array<int>")))
    return _strengths(model.transform(alone), F.exp(vector_to_array("rawPrediction")[1]))


def _strengths(entities: DataFrame, strength: Column) -> DataFrame:
    return entities.select(*(F.col(f"entity.{c}").alias(c) for c in ENTITY), "duels",
                           strength.alias("strength"))
