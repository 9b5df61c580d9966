"""Properties of the keyed upserts: replays are harmless, keys stay unique,
untouched partitions keep their files, NULL or repeated keys write nothing,
and an update to NULL wins."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.feeds import PROCESSED, RACE_BUCKET, TableSpec
from paddock.lakehouse import Lakehouse
from paddock.operators.keys import BatchKeyError
from paddock.operators.upsert import upsert_all, upsert_columns
from paddock.schemas import schema

SPEC = TableSpec(PROCESSED, "laps", schema("race_id BIGINT, driver_id BIGINT, lap INT, ms INT"),
                 ("race_id", "driver_id", "lap"), RACE_BUCKET)
SCORES = TableSpec(PROCESSED, "scores",
                   schema("race_year INT, name STRING, driver_id BIGINT, race_id BIGINT, "
                          "position INT, created_date TIMESTAMP, updated_date TIMESTAMP"),
                   ("driver_id", "race_id"), "race_year", hidden=schema("inserted_by STRING"))


def frame(spark, rows, spec=SPEC):
    return spark.createDataFrame(rows, spec.schema)


def content(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def files_of(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


@pytest.fixture()
def table(spark, scratch):
    lake = Lakehouse(spark, scratch, race_bucket_width=10)
    t = lake.table(SPEC)
    upsert_all(t, frame(spark, [(1, 1, 1, 100), (1, 1, 2, 101), (25, 1, 1, 90)]))
    return t


def test_first_load_creates_the_table(table):
    assert content(table) == [(1, 1, 1, 100), (1, 1, 2, 101), (25, 1, 1, 90)]


def test_update_insert_and_keep(spark, table):
    upsert_all(table, frame(spark, [(1, 1, 2, None), (1, 1, 3, 102)]))
    assert content(table) == [(1, 1, 1, 100), (1, 1, 2, None), (1, 1, 3, 102), (25, 1, 1, 90)]


def test_replay_changes_nothing(spark, table):
    batch = frame(spark, [(1, 1, 2, 99)])
    upsert_all(table, batch)
    once = content(table)
    upsert_all(table, batch)
    assert content(table) == once
    keys = table.read().groupBy("race_id", "driver_id", "lap").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_untouched_partitions_keep_their_files(spark, table):
    before = {p: m for p, m in files_of(table.path).items() if f"{RACE_BUCKET}=2" in p}
    assert before
    upsert_all(table, frame(spark, [(1, 1, 1, 50)]))
    after = {p: m for p, m in files_of(table.path).items() if f"{RACE_BUCKET}=2" in p}
    assert after == before


def test_races_without_stored_rows_are_added_beside_the_others(spark, table):
    before = files_of(table.path)
    upsert_all(table, frame(spark, [(2, 1, 1, 70), (26, 1, 1, 80)]))
    after = files_of(table.path)
    assert {p: after.get(p) for p in before} == before
    assert content(table) == [(1, 1, 1, 100), (1, 1, 2, 101), (2, 1, 1, 70), (25, 1, 1, 90), (26, 1, 1, 80)]


def test_folders_do_not_grow_with_the_number_of_races(spark, scratch):
    laps = spark.range(1, 40_001).selectExpr("id AS race_id", "id AS driver_id", "1 AS lap", "90 AS ms")
    upsert_all(Lakehouse(spark, scratch).table(SPEC), laps)
    assert len({os.path.dirname(p) for p in files_of(scratch + "/processed")}) <= 66
    # opened anew, the table keeps its ranges, so that a correction finds its row
    table = Lakehouse(spark, scratch).table(SPEC)
    upsert_all(table, frame(spark, [(39_999, 39_999, 1, 91)]))
    assert table.read().count() == 40_000
    assert [r.ms for r in table.read().where("race_id = 39999").collect()] == [91]


@pytest.mark.parametrize("rows", [
    [(1, None, 9, 1)],                      # NULL key column
    [(1, 1, 9, 1), (1, 1, 9, 2)],           # repeated key
])
def test_bad_keys_write_nothing(spark, table, rows):
    before = content(table)
    with pytest.raises(BatchKeyError):
        upsert_all(table, frame(spark, rows))
    assert content(table) == before


def test_empty_batch_changes_nothing(spark, table):
    before = content(table)
    upsert_all(table, frame(spark, []))
    assert content(table) == before


def test_column_merge_keeps_first_values_and_redo_reinserts(spark, scratch):
    lake = Lakehouse(spark, scratch)
    t = lake.table(SCORES)
    def src(rows):
        return spark.createDataFrame(
            rows, "race_year INT, name STRING, driver_id BIGINT, race_id BIGINT, position INT")

    upsert_columns(t, src([(2020, "A", 1, 1, 3)]), update=["position"], delivery="d1")
    upsert_columns(t, src([(2020, "B", 1, 1, 1), (2020, "C", 2, 1, 2)]), update=["position"],
                   delivery="d2")
    # d2 redone after an interruption: its own insert stays an insert
    upsert_columns(t, src([(2020, "B", 1, 1, 1), (2020, "C", 2, 1, 2)]), update=["position"],
                   delivery="d2")
    got = {r.driver_id: (r.name, r.position, r.updated_date is None) for r in t.read().collect()}
    assert got == {1: ("A", 1, False), 2: ("C", 2, True)}
