"""Declarative specs of the eight delivered feeds and of the stored tables.

One spec per feed replaces a loader per feed: its delivered schema, the
projection into the processed table, the key a delivery must not repeat, the
partition column and the load mode (snapshot replace or keyed upsert).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.schemas import schema

from paddock.functions import columns as C

# Delivered (raw) schemas, as the landing files carry them. Ids are BIGINT.
CIRCUITS_RAW = schema(
    "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
    "lat STRING, lng STRING, alt STRING, url STRING")
RACES_RAW = schema(
    "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
    "time STRING, url STRING")
CONSTRUCTORS_RAW = schema(
    "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING")
DRIVERS_RAW = schema(
    "driverId BIGINT, driverRef STRING, number INT, code STRING, "
    "name NESTED, dob STRING, nationality STRING, url STRING",
    name=schema("forename STRING, surname STRING"))
RESULTS_RAW = schema(
    "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "grid INT, position INT, positionText STRING, positionOrder INT, points DOUBLE, laps INT, "
    "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
    "fastestLapSpeed DOUBLE, statusId INT")
PIT_STOPS_RAW = schema(
    "raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT")
LAP_TIMES_RAW = schema(
    "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT")
QUALIFYING_RAW = schema(
    "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING")

AUDIT_DDL = "data_source STRING, file_date STRING, ingestion_date TIMESTAMP"

# Stored schemas of the processed layer (audit columns last).
CIRCUITS = schema(
    "circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING, "
    "latitude DOUBLE, longitude DOUBLE, altitude INT, " + AUDIT_DDL)
RACES = schema(
    "race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, race_name STRING, date DATE, "
    "time STRING, race_timestamp TIMESTAMP, " + AUDIT_DDL)
CONSTRUCTORS = schema(
    "constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, " + AUDIT_DDL)
DRIVERS = schema(
    "driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, "
    "birth_date DATE, nationality STRING, " + AUDIT_DDL)
RESULTS = schema(
    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
    "grid INT, position INT, position_text STRING, position_order INT, points DOUBLE, laps INT, "
    "time STRING, milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, "
    "fastest_lap_speed DOUBLE, " + AUDIT_DDL)
PIT_STOPS = schema(
    "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, time STRING, duration STRING, "
    "milliseconds INT, " + AUDIT_DDL)
LAP_TIMES = schema(
    "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
    + AUDIT_DDL)
QUALIFYING = schema(
    "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, "
    "position INT, q1 STRING, q2 STRING, q3 STRING, " + AUDIT_DDL)

# Stored schemas of the presentation layer.
RACE_RESULTS = schema(
    "race_id BIGINT, race_year INT, race_name STRING, race_date DATE, circuit_location STRING, "
    "driver_id BIGINT, driver_name STRING, driver_number INT, driver_nationality STRING, "
    "team STRING, grid INT, fastest_lap INT, race_time STRING, points DOUBLE, position INT, "
    "file_date STRING, created_date TIMESTAMP")
DRIVER_STANDINGS = schema(
    "race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, "
    "wins BIGINT, rank INT")
CONSTRUCTOR_STANDINGS = schema(
    "race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT")
CALCULATED_RACE_RESULTS = schema(
    "race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, "
    "position INT, points DOUBLE, calculated_points INT, created_date TIMESTAMP, "
    "updated_date TIMESTAMP")

# Stored tables keyed by race are laid out in ranges of race ids: one folder
# per range (a new race lands in the newest range, so a delivery rewrites few
# folders). Ranges hold this many ids, or more where a table's first rows would
# otherwise spread over more than MAX_RACE_BUCKETS folders.
DEFAULT_RACE_BUCKET_WIDTH = 100
MAX_RACE_BUCKETS = 64
RACE_BUCKET = "race_bucket"


def race_bucket(width: int) -> Column:
    """Range bucket of ``race_id``: fixed by the key, so a row never moves."""
    return F.floor(F.col("race_id") / F.lit(width)).cast("bigint")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its layer, name, columns and layout."""

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition: str | None = None
    # extra stored columns that are not part of the table's public columns
    hidden: StructType = field(default_factory=lambda: StructType([]))

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def stored_schema(self, bucket_partition: bool) -> StructType:
        fields = list(self.schema.fields) + list(self.hidden.fields)
        if bucket_partition and self.partition == RACE_BUCKET:
            fields.append(schema(f"{RACE_BUCKET} BIGINT").fields[0])
        return StructType(fields)


@dataclass(frozen=True)
class FeedSpec:
    """A delivered feed and the processed table it loads into."""

    name: str
    raw_schema: StructType
    table: TableSpec
    mode: str                      # "snapshot" (replace whole) or "upsert" (keyed)
    raw_key: tuple[str, ...]       # key a delivery's rows must not repeat, raw names
    project: Callable[[DataFrame], DataFrame]
    file_format: str               # landing format: csv, csv_folder, json, json_multiline, json_folder
    file_name: str                 # landing file or folder name inside a dated folder


def _carried(df: DataFrame) -> list[str]:
    """Lineage columns a projection passes through when the input has them."""
    return [c for c in ("file_date",) if c in df.columns]


def _circuits(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        "name", "location", "country",
        C.decimal_text_to_double(F.col("lat")).alias("latitude"),
        C.decimal_text_to_double(F.col("lng")).alias("longitude"),
        C.whole_text_to_int(F.col("alt")).alias("altitude"),
        *_carried(df),
    )


def _races(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        "round",
        F.col("circuitId").alias("circuit_id"),
        F.col("name").alias("race_name"),
        "date", "time",
        C.date_time_to_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"),
        *_carried(df),
    )


def _constructors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("constructorId").alias("constructor_id"),
        F.col("constructorRef").alias("constructor_ref"),
        "name", "nationality",
        *_carried(df),
    )


def _drivers(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        "number", "code",
        C.concat_strings(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("name"),
        C.iso_date_text_to_date(F.col("dob")).alias("birth_date"),
        "nationality",
        *_carried(df),
    )


def _results(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "grid", "position",
        F.col("positionText").alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        F.col("points").cast("double").alias("points"),
        "laps", "time", "milliseconds",
        F.col("fastestLap").alias("fastest_lap"),
        "rank",
        F.col("fastestLapTime").alias("fastest_lap_time"),
        F.col("fastestLapSpeed").cast("double").alias("fastest_lap_speed"),
        *_carried(df),
    )


def _pit_stops(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "stop", "lap", "time", "duration", "milliseconds",
        *_carried(df),
    )


def _lap_times(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap", "position", "time", "milliseconds",
        *_carried(df),
    )


def _qualifying(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        "number", "position", "q1", "q2", "q3",
        *_carried(df),
    )


PROCESSED = "processed"
PRESENTATION = "presentation"
RAW = "raw"

CIRCUITS_TABLE = TableSpec(PROCESSED, "circuits", CIRCUITS, ("circuit_id",))
RACES_TABLE = TableSpec(PROCESSED, "races", RACES, ("race_id",), "race_year")
CONSTRUCTORS_TABLE = TableSpec(PROCESSED, "constructors", CONSTRUCTORS, ("constructor_id",))
DRIVERS_TABLE = TableSpec(PROCESSED, "drivers", DRIVERS, ("driver_id",))
RESULTS_TABLE = TableSpec(PROCESSED, "results", RESULTS, ("result_id", "race_id"), RACE_BUCKET)
PIT_STOPS_TABLE = TableSpec(PROCESSED, "pit_stops", PIT_STOPS, ("race_id", "driver_id", "stop"),
                            RACE_BUCKET)
LAP_TIMES_TABLE = TableSpec(PROCESSED, "lap_times", LAP_TIMES, ("race_id", "driver_id", "lap"),
                            RACE_BUCKET)
QUALIFYING_TABLE = TableSpec(PROCESSED, "qualifying", QUALIFYING, ("qualify_id", "race_id"),
                             RACE_BUCKET)

RACE_RESULTS_TABLE = TableSpec(PRESENTATION, "race_results", RACE_RESULTS,
                               ("driver_id", "race_id"), RACE_BUCKET)
DRIVER_STANDINGS_TABLE = TableSpec(PRESENTATION, "driver_standings", DRIVER_STANDINGS,
                                   ("race_year", "driver_name", "driver_nationality"), "race_year")
CONSTRUCTOR_STANDINGS_TABLE = TableSpec(PRESENTATION, "constructor_standings",
                                        CONSTRUCTOR_STANDINGS, ("race_year", "team"), "race_year")
# inserted_by: the delivery that first inserted the row, so that redoing an
# interrupted delivery re-inserts its own rows instead of counting them as
# matched again.
CALCULATED_RACE_RESULTS_TABLE = TableSpec(
    PRESENTATION, "calculated_race_results", CALCULATED_RACE_RESULTS, ("driver_id", "race_id"),
    RACE_BUCKET, hidden=schema("inserted_by STRING"))

PRESENTATION_TABLES = (RACE_RESULTS_TABLE, DRIVER_STANDINGS_TABLE, CONSTRUCTOR_STANDINGS_TABLE,
                       CALCULATED_RACE_RESULTS_TABLE)

FEEDS: dict[str, FeedSpec] = {
    "circuits": FeedSpec("circuits", CIRCUITS_RAW, CIRCUITS_TABLE, "snapshot", ("circuitId",),
                         _circuits, "csv", "circuits.csv"),
    "races": FeedSpec("races", RACES_RAW, RACES_TABLE, "snapshot", ("raceId",), _races,
                      "csv", "races.csv"),
    "constructors": FeedSpec("constructors", CONSTRUCTORS_RAW, CONSTRUCTORS_TABLE, "snapshot",
                             ("constructorId",), _constructors, "json", "constructors.json"),
    "drivers": FeedSpec("drivers", DRIVERS_RAW, DRIVERS_TABLE, "snapshot", ("driverId",),
                        _drivers, "json", "drivers.json"),
    "results": FeedSpec("results", RESULTS_RAW, RESULTS_TABLE, "upsert", ("raceId", "driverId"),
                        _results, "json", "results.json"),
    "pit_stops": FeedSpec("pit_stops", PIT_STOPS_RAW, PIT_STOPS_TABLE, "upsert",
                          ("raceId", "driverId", "stop"), _pit_stops, "json_multiline",
                          "pit_stops.json"),
    "lap_times": FeedSpec("lap_times", LAP_TIMES_RAW, LAP_TIMES_TABLE, "upsert",
                          ("raceId", "driverId", "lap"), _lap_times, "csv_folder", "lap_times"),
    "qualifying": FeedSpec("qualifying", QUALIFYING_RAW, QUALIFYING_TABLE, "upsert",
                           ("qualifyId", "raceId"), _qualifying, "json_folder", "qualifying"),
}

# Load order of one delivery: dimensions first, then facts.
FEED_ORDER = ("circuits", "races", "constructors", "drivers",
              "results", "pit_stops", "lap_times", "qualifying")

# Results laid out one folder per race, for jobs that write whole races.
RESULTS_BY_RACE = TableSpec(PROCESSED, "results", RESULTS, ("result_id", "race_id"), "race_id")
