"""Deliveries issued again, layers dropped and rebuilt, and stages that aren't
applied twice."""

import pytest
from pyspark.sql import functions as F

from golden import DATES, golden_feeds
from paddock.feeds import RESULTS_TABLE
from paddock.lakehouse import Lakehouse, Table
from paddock.plans.catch_up import catch_up
from paddock.plans.ingest import load_full_history, processed
from paddock.streaming.deliveries import apply_micro_batch


@pytest.fixture()
def applied(spark, tmp_path):
    """A lakehouse with a source's deliveries applied."""
    def of(source, name):
        lake = Lakehouse(spark, str(tmp_path / name), database_prefix=f"restate_{name}_")
        catch_up(lake, source)
        return lake
    return of


def test_recovery_leaves_later_writes_alone(spark, applied):
    lake = applied(golden_feeds(spark, dates=DATES[:2]), "later")
    table = lake.table(RESULTS_TABLE)
    table.overwrite(spark.createDataFrame(table.read_stored().withColumn("position", F.lit(5)).collect(),
                                          table.stored_schema))
    table.recover()
    assert {r.position for r in table.read().collect()} == {5}


def test_a_stream_that_stops_while_partitions_are_replaced_loses_nothing(spark, tmp_path, monkeypatch):
    rows = golden_feeds(spark).feed("results")
    lakes = [Lakehouse(spark, str(tmp_path / n), database_prefix=f"stream_{n}_") for n in ("whole", "stopped")]
    replace, calls = Table._replace_from_stage, []

    def stop_once(table):
        if "stopped" in table.path and not calls:
            calls.append(1)
            # made-up damage: the table is as empty as between deleting and writing
            spark.createDataFrame([], table.stored_schema).write.mode("overwrite").parquet(table.path)
            raise RuntimeError("stopped")
        replace(table)

    monkeypatch.setattr(Table, "_replace_from_stage", stop_once)
    for lake in lakes:
        lake.create_layers()
        for i, date in enumerate(DATES):
            batch = rows.where(F.col("file_date") == date)
            try:
                apply_micro_batch(lake, "results", batch, "feed", f"s#{i}")
            except RuntimeError:
                apply_micro_batch(lake, "results", batch, "feed", f"s#{i}")
    assert calls
    found = [sorted(map(str, processed(lake, "results").drop("ingestion_date").collect())) for lake in lakes]
    assert found[0] == found[1]
