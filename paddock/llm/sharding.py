"""Spreads documents over shards by consistent hashing with bounded loads.

Every shard stands at many points of a ring of ``CELLS`` cells. A document
belongs to the next point clockwise from its hash. A shard takes no more than
its share; what is too much for it goes on clockwise to the next point whose
shard has room. So counts differ by one at most, and another shard moves
little more than what it takes in.

Documents are counted for each arc of the ring first. Who goes where is settled
on those counts, a table as long as the ring has points, whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

CELLS = 1 << 16
POINTS = 64


def ring(spark: SparkSession, shards: int, points: int = POINTS) -> DataFrame:
    """``arc`` (the cell that the point ending it stands on), ``shard`` and
    ``before`` (where the arc begins). Of two points on one cell, the lower
    shard's stays."""
    placed = (spark.range(shards * points)
              .select(F.expr(f"cast(id div {points} AS int)").alias("shard"),
                      F.pmod(F.xxhash64("id"), F.lit(CELLS)).alias("arc"))
              .groupBy("arc").agg(F.min("shard").alias("shard")))
    clockwise = Window.orderBy("arc")
    around = Window.partitionBy()
    return placed.withColumn("before", F.coalesce(
        F.lag("arc").over(clockwise), F.max("arc").over(around) - CELLS))


def _arc_of_cell(points: DataFrame) -> DataFrame:
    return points.select("arc", F.explode(F.sequence(F.col("before") + 1, "arc")).alias("cell")) \
        .select("arc", F.pmod("cell", F.lit(CELLS)).alias("cell"))


def _shares(arcs: DataFrame, shards: int) -> DataFrame:
    """For each arc, what its own shard keeps and what goes on. ``arcs`` has a
    count ``n`` for each."""
    own = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(Window.partitionBy())
    share = F.expr(f"total div {shards} + CASE WHEN shard < total % {shards} THEN 1 ELSE 0 END")
    before = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    return (arcs.withColumn("total", total).withColumn("share", share)
            .withColumn("slot", F.coalesce(F.sum("n").over(own), F.lit(0)))
            .withColumn("stays", F.greatest(F.lit(0), F.least("n", F.col("share") - F.col("slot"))))
            .withColumn("goes", F.col("n") - F.col("stays"))
            .withColumn("number", F.coalesce(F.sum("goes").over(before), F.lit(0))))


def _settled_overflow(shares: DataFrame, shards: int) -> DataFrame:
    """Which shard takes the documents that go on: ranges of their numbers.

    The crowd walks round the ring twice; documents join it at their arc in the
    first turn, and each point lets in those in front while its shard has room.
    """
    everyone = F.sort_array(F.collect_list(F.struct("arc", "shard", "goes")))
    full = F.collect_list(F.struct("shard", "share", "stays"))
    one = shares.agg(everyone.alias("points"), full.alias("full"), F.max("total").alias("total"))
    return one.selectExpr(f"""
        aggregate(
          concat(points, transform(points, p -> named_struct(
            'arc', p.arc, 'shard', p.shard, 'goes', 0L))),
          named_struct(
            'come', 0L, 'placed', 0L,
            'room', transform(sequence(0, {shards - 1}), s ->
              total div {shards} + if(s < total % {shards}, 1L, 0L)
              - aggregate(filter(full, f -> f.shard = s), 0L, (a, f) -> a + f.stays)),
            'taken', cast(array() AS array<struct<number: bigint, past: bigint, shard: int>>)),
          (s, p) -> named_struct(
            'come', s.come + p.goes,
            'placed', s.placed + least(s.come + p.goes - s.placed, s.room[p.shard]),
            'room', transform(s.room, (r, i) -> if(i = p.shard,
              r - least(s.come + p.goes - s.placed, r), r)),
            'taken', if(least(s.come + p.goes - s.placed, s.room[p.shard]) > 0,
              concat(s.taken, array(named_struct(
                'number', s.placed,
                'past', s.placed + least(s.come + p.goes - s.placed, s.room[p.shard]),
                'shard', p.shard))),
              s.taken)),
          s -> s.taken) AS taken""").select(F.explode("taken").alias("t")).select("t.*")


def _routes(arcs: DataFrame, shards: int) -> DataFrame:
    """Where the documents of each arc go, by their rank in it: those from
    ``first`` to before ``past`` fill ``shard`` from ``slot`` on."""
    shares = _shares(arcs, shards)
    stay = shares.where("stays > 0").select(
        "arc", F.lit(0).cast("long").alias("first"), F.col("stays").alias("past"), "shard", "slot")
    kept = shares.groupBy("shard").agg(F.sum("stays").alias("kept"))
    # both the arcs and the takers cut the crowd into ranges: lay one over the other
    cuts = shares.where("goes > 0").select(
        "number", "arc", F.struct("stays", F.col("number").alias("start")).alias("of_arc"),
        F.lit(None).cast("int").alias("shard")).unionByName(
        _settled_overflow(shares, shards).select("number", "shard"), allowMissingColumns=True)
    so_far = Window.orderBy("number").rangeBetween(Window.unboundedPreceding, 0)
    pieces = (cuts.select("number", *(F.last(c, ignorenulls=True).over(so_far).alias(c)
                                      for c in ("arc", "of_arc", "shard"))).distinct())
    end = F.lead("number").over(Window.orderBy("number"))
    crowd = shares.agg(F.sum("goes").alias("crowd"))
    pieces = (pieces.join(F.broadcast(crowd), F.col("number") < F.col("crowd"))
              .withColumn("end", F.coalesce(end, "crowd")))
    earlier = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("of_arc.stays") + F.col("number") - F.col("of_arc.start")
    return stay.union(pieces.join(kept, "shard").select(
        "arc", first.alias("first"), (first + F.col("end") - F.col("number")).alias("past"), "shard",
        (F.col("kept") + F.coalesce(F.sum(F.col("end") - F.col("number")).over(earlier), F.lit(0)))
        .alias("slot")))


def assign(docs: DataFrame, shards: int, points: int = POINTS, text: str = "text",
           id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``size`` (bytes of the text and 8 more),
    ``text_crc32``, ``shard`` and ``slot`` (its place there, without gaps).

    A null text counts as empty. Rows that are alike in id, size and checksum
    are counted together and told apart only by their slots, so neither a
    repeated row nor a repeated or missing id burdens one task.
    """
    spark = docs.sparkSession
    circle = ring(spark, shards, points)
    plain = F.coalesce(F.col(text), F.lit(""))
    alike = (docs.select(F.col(id_column).alias("id"),
                         (F.octet_length(plain) + 8).cast("long").alias("size"),
                         F.crc32(plain).alias("text_crc32"))
             .groupBy("id", "size", "text_crc32").agg(F.count("*").alias("rows"))
             .withColumn("hash", F.xxhash64("id", "size", "text_crc32"))
             .withColumn("cell", F.pmod("hash", F.lit(CELLS)))
             .join(F.broadcast(_arc_of_cell(circle)), "cell"))
    counted = alike.groupBy("arc").agg(F.sum("rows").alias("n"))
    arcs = circle.join(counted, "arc", "left").select(
        "arc", "shard", F.coalesce("n", F.lit(0)).alias("n"))
    order = Window.partitionBy("arc").orderBy("hash", "id", "size", "text_crc32")
    ranked = alike.withColumn("upto", F.sum("rows").over(order)).select(
        "id", "size", "text_crc32", "arc",
        F.explode(F.sequence(F.col("upto") - F.col("rows"), F.col("upto") - 1)).alias("rank"))
    routes = _routes(arcs, shards).withColumnRenamed("arc", "of")
    return (ranked.join(F.broadcast(routes), (F.col("arc") == F.col("of"))
                        & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past")))
            .select("id", "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))
