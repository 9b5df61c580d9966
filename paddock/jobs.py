"""Runnable jobs: each takes a session and the folder holding the delivered
feeds (one Parquet table per feed, deliveries told apart by ``file_date``)
and returns a DataFrame.

Jobs over stored tables first bring the tables they need up to date (one feed, the
presentation layer, or with ``current_state`` every table): each delivery in date
order, a no-op when nothing is new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.feeds import (CALCULATED_RACE_RESULTS_TABLE, CONSTRUCTOR_STANDINGS_TABLE,
                           DRIVER_STANDINGS_TABLE, RACE_RESULTS_TABLE, RESULTS_BY_RACE)
from paddock.lakehouse import Lakehouse
from paddock.plans import (audits, control, documents, history, laps, presentation, quarantine, reports, reset, seasons,
                           strategy, strength, writes)
from paddock.plans.catch_up import catch_up
from paddock.plans.ingest import load_full_history as _load_full_history, processed
from paddock.plans.restate import standing_at
from paddock.plans.warehouse import (current_state, feed_state, lakehouse_root, presentation_state,
                                     scratch_lakehouse)
from paddock.sources.feeds import TableFeeds
from paddock.sources import catalog


# ---- stored tables after every delivery ---------------------------------

def _state(spark: SparkSession, folder: str) -> Lakehouse:
    return current_state(spark, folder)


def _processed(spark, folder, name) -> DataFrame:
    return processed(feed_state(spark, folder, name), name)


def _presentation(spark, folder, spec) -> DataFrame:
    return presentation_state(spark, folder, spec.name).table(spec).read()


def _scored(spark, folder) -> DataFrame:
    return _presentation(spark, folder, CALCULATED_RACE_RESULTS_TABLE)


def _race_results(spark, folder) -> DataFrame:
    return _presentation(spark, folder, RACE_RESULTS_TABLE)


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    """Processed circuits after loading every delivery in date order."""
    return _processed(spark, folder, "circuits")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "races")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "constructors")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "drivers")


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Processed results after upserting every delivery in date order."""
    return _processed(spark, folder, "results")


def ingest_pit_stops(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "pit_stops")


def ingest_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "lap_times")


def ingest_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return _processed(spark, folder, "qualifying")


def load_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and processed table: rows the load wrote and table size after."""
    return audits.load_log(_state(spark, folder))


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery loaded although some rows are bad: those are set aside
    with a reason; rows loaded and set aside per delivery and table."""
    return quarantine.load_all(_fresh(spark, folder, "quarantine"), TableFeeds(spark, folder))


def catch_up_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The record of applied deliveries after catching up (file_date, seq)."""
    return control.read_log(_state(spark, folder), "applied_deliveries").select(
        "file_date", "seq")


def refresh_presentation_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery and presentation table: rows upserted and table size after."""
    return audits.refresh_log(_state(spark, folder))


def refresh_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return _race_results(spark, folder)


def refresh_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _presentation(spark, folder, DRIVER_STANDINGS_TABLE)


def past_standings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole driver standings as published after each delivery."""
    lake = _state(spark, folder)
    stood = standing_at(lake.table(DRIVER_STANDINGS_TABLE), list(control.applied_deliveries(lake)))
    return stood.withColumnRenamed("as_of", "file_date")


def refresh_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _presentation(spark, folder, CONSTRUCTOR_STANDINGS_TABLE)


def refresh_calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder)


def rebuild_calculated_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table rebuilt whole from stored results, written to its own
    lakehouse so the incrementally kept table stays as it is."""
    return presentation.rebuild_calculated_race_results(
        _state(spark, folder), scratch_lakehouse(spark, folder, "rebuild"))


def load_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every processed table rebuilt from all deliveries at once (no
    de-duplication); returns the rebuilt results table."""
    lake = scratch_lakehouse(spark, folder, "full-history")
    _load_full_history(lake, TableFeeds(spark, folder))
    return lake.table(RESULTS_BY_RACE).read()


def _fresh(spark: SparkSession, folder: str, purpose: str) -> Lakehouse:
    """A new, empty lakehouse for jobs whose result depends on starting empty."""
    return Lakehouse(spark, f"{lakehouse_root(spark, folder, purpose)}/{uuid.uuid4().hex}")


def append_results_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Results appended delivery by delivery, the last one twice."""
    return writes.append_deliveries(_fresh(spark, folder, "append"), TableFeeds(spark, folder))


def reload_touched_race_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Results reloaded by replacing whole race partitions per delivery."""
    return writes.reload_race_partitions(_fresh(spark, folder, "reload"),
                                         TableFeeds(spark, folder))


def reset_and_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Both layers as a full reload leaves them, dropped and built up again delivery
    by delivery; rows per table before and after."""
    source = TableFeeds(spark, folder)
    lake = _fresh(spark, folder, "reset")
    lake.database_prefix = f"reset_{uuid.uuid4().hex}_"
    catch_up(lake, source)
    _load_full_history(lake, source)
    return reset.reset_and_replay(lake, source)


def publish_race_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every race as one JSON document, published delivery by delivery."""
    return documents.load_and_publish(_fresh(spark, folder, "documents"), TableFeeds(spark, folder))


def races_by_year_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Processed races written one folder per season and read back."""
    target = f"{lakehouse_root(spark, folder, 'races-by-year')}/{uuid.uuid4().hex}"
    return writes.season_folder_round_trip(_processed(spark, folder, "races"), target)


def register_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the raw layer over the delivered files; rows read per feed."""
    return catalog.register_raw_tables(spark, TableFeeds(spark, folder),
                                       location=lakehouse_root(spark, folder, "raw-layer"))


def describe_layers(spark: SparkSession, folder: str) -> DataFrame:
    return audits.describe_layers(_state(spark, folder))


# ---- audits --------------------------------------------------------------

def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_key_audit(_processed(spark, folder, "results"))


def results_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return audits.results_per_race(_processed(spark, folder, "results"))


def latest_races(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return audits.latest_races(_processed(spark, folder, "results"), k)


def latest_standings_seasons(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return audits.latest_standings_seasons(
        _presentation(spark, folder, DRIVER_STANDINGS_TABLE), k)


def one_season_standings(spark: SparkSession, folder: str, race_year: int = 2020) -> DataFrame:
    return audits.one_season_standings(
        _presentation(spark, folder, DRIVER_STANDINGS_TABLE), race_year)


def preview_race_results(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return audits.preview(_race_results(spark, folder), n)


def scored_rows_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return audits.scored_rows_per_delivery(_state(spark, folder), TableFeeds(spark, folder))


def stale_scores_audit(spark: SparkSession, folder: str) -> DataFrame:
    lake = _state(spark, folder)
    return audits.stale_scores_audit(lake.table(CALCULATED_RACE_RESULTS_TABLE).read(),
                                     presentation.rebuilt_scores(lake))


def orphan_results(spark: SparkSession, folder: str) -> DataFrame:
    lake = _state(spark, folder)
    return audits.orphan_results(*(processed(lake, n) for n in
                                   ("results", "races", "circuits", "drivers", "constructors")))


def classification_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.classification_check(_processed(spark, folder, "results"),
                                       _processed(spark, folder, "lap_times"))


def season_points_scale_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.season_points_scale_audit(_processed(spark, folder, "results"),
                                            _processed(spark, folder, "races"))


def driver_nationality_drift(spark: SparkSession, folder: str) -> DataFrame:
    return audits.driver_nationality_drift(TableFeeds(spark, folder).feed("drivers"))


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each circuit, team, race and driver, with its dates."""
    return history.write_history(TableFeeds(spark, folder), _fresh(spark, folder, "history").root)


def delivery_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.delivery_quality_report(TableFeeds(spark, folder))


def results_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return audits.results_change_log(_state(spark, folder))


# ---- lap and pit-stop analytics -------------------------------------------

def gap_to_leader_by_lap(spark: SparkSession, folder: str) -> DataFrame:
    return laps.gap_to_leader_by_lap(_processed(spark, folder, "lap_times"))


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return laps.fastest_lap_per_race(_processed(spark, folder, "lap_times"))


def lap_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_time_stats(_processed(spark, folder, "lap_times"))


def median_lap_time(spark: SparkSession, folder: str) -> DataFrame:
    return laps.median_lap_time(_processed(spark, folder, "lap_times"))


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return laps.position_changes(_processed(spark, folder, "lap_times"))


def places_gained_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return laps.places_gained_per_race(position_changes(spark, folder))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return laps.pit_stop_summary(_processed(spark, folder, "pit_stops"))


def fastest_pit_stops_by_season(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return laps.fastest_pit_stops_by_season(_processed(spark, folder, "pit_stops"),
                                            _processed(spark, folder, "races"), k)


def stints(spark: SparkSession, folder: str) -> DataFrame:
    return laps.stints(_processed(spark, folder, "lap_times"),
                       _processed(spark, folder, "pit_stops"))


def pit_stop_lap_loss(spark: SparkSession, folder: str) -> DataFrame:
    return laps.pit_stop_lap_loss(_processed(spark, folder, "pit_stops"),
                                  _processed(spark, folder, "lap_times"))


def overtakes_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    return laps.overtakes_per_driver(_processed(spark, folder, "lap_times"),
                                     _processed(spark, folder, "pit_stops"))


def clean_race_pace(spark: SparkSession, folder: str) -> DataFrame:
    return strategy.clean_race_pace(_processed(spark, folder, "lap_times"),
                                    _processed(spark, folder, "pit_stops"))


def undercuts(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    return strategy.undercuts(_processed(spark, folder, "lap_times"),
                              _processed(spark, folder, "pit_stops"), window)


def circuit_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    return laps.circuit_lap_records(_processed(spark, folder, "lap_times"),
                                    _processed(spark, folder, "races"))


def slow_laps(spark: SparkSession, folder: str, factor: float = 1.3) -> DataFrame:
    return laps.slow_laps(_processed(spark, folder, "lap_times"), factor)


def approx_lap_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_lap_time_quantiles(_processed(spark, folder, "lap_times"))


def approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_distinct_drivers_per_season(_processed(spark, folder, "lap_times"),
                                                   _processed(spark, folder, "races"))


# ---- race and season analytics --------------------------------------------

def race_winners(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.race_winners(_race_results(spark, folder))


def driver_season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_season_standings(_race_results(spark, folder))


def constructor_season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.constructor_season_standings(_race_results(spark, folder))


def season_champions(spark: SparkSession, folder: str) -> DataFrame:
    rr = _race_results(spark, folder)
    return seasons.season_champions(seasons.driver_season_standings(rr),
                                    seasons.constructor_season_standings(rr))


def champions_by_points_scale(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.champions_by_points_scale(_processed(spark, folder, "results"),
                                             _processed(spark, folder, "races"),
                                             season_points_scale_audit(spark, folder))


def driver_and_car_strength(spark: SparkSession, folder: str) -> DataFrame:
    return strength.driver_and_car_strength(_processed(spark, folder, "results"),
                                            _processed(spark, folder, "races"))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_career_summary(_race_results(spark, folder))


def constructor_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.constructor_season_summary(_race_results(spark, folder))


def championship_progression(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.championship_progression(_race_results(spark, folder))


def championship_leader_by_race(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.championship_leader_by_race(_race_results(spark, folder))


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.teammate_head_to_head(_processed(spark, folder, "results"),
                                         _processed(spark, folder, "races"))


def grid_to_finish_gain(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.grid_to_finish_gain(_processed(spark, folder, "results"),
                                       _processed(spark, folder, "races"))


def pole_to_win_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.pole_to_win_conversion(_processed(spark, folder, "results"),
                                          _processed(spark, folder, "races"))


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.qualifying_gap_to_pole(_processed(spark, folder, "qualifying"))


def nationality_season_points(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.nationality_season_points(_race_results(spark, folder))


def driver_age_at_first_win(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_age_at_first_win(_race_results(spark, folder),
                                           _processed(spark, folder, "drivers"))


def driver_circuit_record(spark: SparkSession, folder: str) -> DataFrame:
    return seasons.driver_circuit_record(_race_results(spark, folder),
                                         _processed(spark, folder, "races"))


# ---- dominance reports -----------------------------------------------------

def dominant_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    return reports.dominant_drivers(_scored(spark, folder), min_races)


def dominant_drivers_period(spark: SparkSession, folder: str, min_races: int = 50,
                            first_year: int = 2011, last_year: int = 2020) -> DataFrame:
    return reports.dominant_drivers_period(_scored(spark, folder), min_races, first_year,
                                           last_year)


def dominant_teams(spark: SparkSession, folder: str, min_races: int = 100) -> DataFrame:
    return reports.dominant_teams(_scored(spark, folder), min_races)


def dominant_teams_period(spark: SparkSession, folder: str, min_races: int = 100,
                          first_year: int = 2011, last_year: int = 2020) -> DataFrame:
    return reports.dominant_teams_period(_scored(spark, folder), min_races, first_year,
                                         last_year)


def ranked_drivers(spark: SparkSession, folder: str, min_races: int = 50) -> DataFrame:
    return reports.ranked_drivers(_scored(spark, folder), min_races)


def ranked_teams(spark: SparkSession, folder: str, min_races: int = 100) -> DataFrame:
    return reports.ranked_teams(_scored(spark, folder), min_races)


def top_driver_seasons(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return reports.top_driver_seasons(_scored(spark, folder), top)


def elite_driver_seasons(spark: SparkSession, folder: str, top: int = 10,
                         min_avg: float = 9) -> DataFrame:
    return reports.elite_driver_seasons(_scored(spark, folder), top, min_avg)


def top_team_seasons(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return reports.top_team_seasons(_scored(spark, folder), top)

