"""Runnable jobs: each takes a session and a dataset root and returns a DataFrame.

A dataset root holds one Parquet dataset per table (``<root>/<table>.parquet``).
Jobs that write output put it in a fresh folder under the session's
checkpoint root (``spark.checkpoint.dir``) and return what reads back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from .plans import (
    activity,
    breakdowns,
    champions,
    dashboard,
    documents,
    graphs,
    ingest,
    ladder,
    ladder_history,
    merge,
    models,
    players,
    quality,
    storage,
    upkeep,
)
from .operators.relational import stored
from .sources import views
from .sources.store import scratch_dir
from .streaming import documents as stream
from .streaming import statistics
from .sources.tables import Tables, declared_columns, require_inputs, scan_table

# ---------------------------------------------------------------- dashboard


def overview(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard.overview(t.participants, t.players, t.matches)


def win_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.win_distribution(Tables(spark, root).participants)


def match_details(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.match_details(Tables(spark, root).matches)


def duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.duration_histogram(Tables(spark, root).matches)


def game_mode_counts(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.game_mode_counts(Tables(spark, root).matches)


def top_game_versions(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.top_game_versions(Tables(spark, root).matches)


def matches_by_day(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.matches_by_day(Tables(spark, root).matches)


def champion_stats(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.champion_stats(Tables(spark, root).participants)


def player_stats(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.player_stats(Tables(spark, root).participants)


def combat_stats(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.combat_stats(Tables(spark, root).participants)


def vision_ranking(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.vision_ranking(dashboard.combat_stats(Tables(spark, root).participants))


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return dashboard.region_summary(t.participants, t.matches)


def champion_damage_vs_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.champion_damage_vs_win_rate(Tables(spark, root).participants)


def player_kda_vs_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.player_kda_vs_win_rate(Tables(spark, root).participants)


def champion_gold_vs_damage(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.champion_gold_vs_damage(Tables(spark, root).participants)


# ------------------------------------------------------------ data quality


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {"players": t.players, "matches": t.matches, "participants": t.participants}


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.duplicate_key_audit(t.players, t.matches, t.participants)


def orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.orphan_audit(t.participants, t.matches, t.players)


def participants_per_match(spark: SparkSession, root: str) -> DataFrame:
    return quality.participants_per_match(Tables(spark, root).participants)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_stored(spark, root))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_profile(_stored(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_counts(Tables(spark, root).participants, "champion")


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.fetch_status_summary(
        {name: getattr(t, name) for name in ("ladder_pages", "summoner_pages", "history_pages", "match_pages")}
    )


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.schema_drift_report(spark, t.participants.schema, t.participant_batch.schema)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.column_null_profile({"matches": t.matches, "participants": t.participants})


def late_document_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_document_report(Tables(spark, root).match_pages)


# -------------------------------------------------------------- breakdowns


def champion_stats_by_region(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.champion_stats_by_region(Tables(spark, root).participants)


def champion_stats_rollup(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.champion_stats_rollup(Tables(spark, root).participants)


def champion_win_rate_by_patch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return breakdowns.champion_win_rate_by_patch(t.participants, t.matches)


def version_adoption_by_day(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.version_adoption_by_day(Tables(spark, root).matches)


def role_distribution(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.role_distribution(Tables(spark, root).participant_batch)


def approx_distinct_players_by_region(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_distinct_players_by_region(Tables(spark, root).participants)


def approx_duration_quantiles_by_mode(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_duration_quantiles_by_mode(Tables(spark, root).matches)


def approx_damage_quantiles_by_champion(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.approx_damage_quantiles_by_champion(Tables(spark, root).participants)


def player_champion_pool(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.player_champion_pool(Tables(spark, root).participants)


def metric_win_correlation(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.metric_win_correlation(Tables(spark, root).participants)


def daily_active_players(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return breakdowns.daily_active_players(t.participants, t.matches)


# --------------------------------------------------------- landed documents


def parse_match_documents(spark: SparkSession, root: str) -> DataFrame:
    return documents.parse_match_documents(Tables(spark, root).match_pages)


def flatten_participants(spark: SparkSession, root: str) -> DataFrame:
    return documents.flatten_participants(Tables(spark, root).match_pages)


def derive_players(spark: SparkSession, root: str) -> DataFrame:
    return documents.derive_players(Tables(spark, root).participants)


def derive_matches(spark: SparkSession, root: str) -> DataFrame:
    return documents.derive_matches(Tables(spark, root).match_pages)


def team_totals(spark: SparkSession, root: str) -> DataFrame:
    return documents.team_totals(Tables(spark, root).match_pages)


def champion_duo_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return documents.champion_duo_win_rates(Tables(spark, root).match_pages)


def lane_matchup_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return documents.lane_matchup_win_rates(Tables(spark, root).match_pages)


# ------------------------------------------------------- ladder and history


def ladder_entries(spark: SparkSession, root: str) -> DataFrame:
    return ladder.ladder_entries(Tables(spark, root).ladder_pages)


def top_ladder_players(spark: SparkSession, root: str) -> DataFrame:
    return ladder.top_ladder_players(Tables(spark, root).ladder_pages)


def resolve_puuid(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ladder.resolve_puuid(t.ladder_pages, t.summoner_pages)


def recent_match_ids(spark: SparkSession, root: str) -> DataFrame:
    return ladder.recent_match_ids(Tables(spark, root).history_pages)


def collect_match_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ladder.collect_match_ids(t.ladder_pages, t.history_pages)


def collect_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ladder.collect_matches(t.ladder_pages, t.history_pages, t.match_pages)


# ------------------------------------------------------------------ merges


def normalize_nested(spark: SparkSession, root: str) -> DataFrame:
    return merge.normalize_nested(Tables(spark, root).participant_batch)


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    return merge.conform_columns(Tables(spark, root).participant_batch)


def merge_participant_batch(spark: SparkSession, root: str) -> DataFrame:
    """Merge the export batch into the participants and publish the result."""
    t = Tables(spark, root)
    target = _database_for(root) + "_merged", scratch_dir(spark, "participants")
    return merge.merge_participant_batch(t.participants, t.participant_batch, *target).table


def merge_player_batch(spark: SparkSession, root: str) -> DataFrame:
    """Merge the export batch's players into the players and publish the result."""
    t = Tables(spark, root)
    target = _database_for(root) + "_merged", scratch_dir(spark, "players")
    return merge.merge_player_batch(t.players, t.participant_batch, *target).table


def merge_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return merge.merge_report(t.participants, t.participant_batch)


def merge_match_batch(spark: SparkSession, root: str) -> DataFrame:
    """Merge headers derived from landed documents into the matches and publish the result."""
    t = Tables(spark, root)
    target = _database_for(root) + "_merged", scratch_dir(spark, "matches")
    return merge.merge_match_batch(t.matches, documents.derive_matches(t.match_pages), *target).table


def upsert_matches_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored matches by the newest landed header of each and publish the result."""
    t = Tables(spark, root)
    target = _database_for(root) + "_upserted", scratch_dir(spark, "matches")
    return merge.upsert_matches(t.matches, documents.latest_document_header(t.match_pages), *target)


# ------------------------------------------------------------------- sinks


def scan_participants(spark: SparkSession, root: str) -> DataFrame:
    """The participant table's declared columns."""
    return declared_columns(scan_table(spark, root, "participants"), "participants")


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten participant rows in column order."""
    return quality.table_preview(scan_table(spark, root, "participants"))


def write_parquet_table(spark: SparkSession, root: str) -> DataFrame:
    rows = scan_table(spark, root, "participants")
    return storage.write_parquet_table(rows, _database_for(root) + "_written", "participants", scratch_dir(spark, "written"))


def write_csv_table(spark: SparkSession, root: str) -> DataFrame:
    return storage.write_csv_table(scan_table(spark, root, "matches"), scratch_dir(spark, "matches_csv"))


def write_partitioned_participants(spark: SparkSession, root: str) -> DataFrame:
    rows = scan_table(spark, root, "participants")
    return storage.write_partitioned_participants(rows, _database_for(root) + "_written", scratch_dir(spark, "by_region"))


def _database_for(root: str) -> str:
    return "matchlens_" + hashlib.sha1(root.encode("utf-8")).hexdigest()[:10]


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return storage.load_tables(spark, root, _database_for(root), scratch_dir(spark, "catalog"))


def load_tables_if_absent(spark: SparkSession, root: str) -> DataFrame:
    return storage.load_tables_if_absent(
        spark, root, _database_for(root) + "_once", scratch_dir(spark, "catalog")
    )


# ---------------------------------------------------------------- ingest


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.ingest_rejects(t.ladder_pages, t.history_pages, t.match_pages, ingest.IngestParams())


def ingest_match_history(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole extraction job into a fresh folder; returns the participant table."""
    t = Tables(spark, root)
    base = scratch_dir(spark, "ingest")
    ingest.run_ingest(spark, t.ladder_pages, t.history_pages, t.match_pages, base)
    return ingest.read_output(spark, base, "participants")


def resume_ingest_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the extraction job after its first output, restart it, return the participants."""
    t = Tables(spark, root)
    base = scratch_dir(spark, "ingest")
    try:
        ingest.run_ingest(
            spark, t.ladder_pages, t.history_pages, t.match_pages, base, stop_after="participants"
        )
    except ingest.IngestStopped:
        pass
    ingest.run_ingest(spark, t.ladder_pages, t.history_pages, t.match_pages, base)
    return ingest.read_output(spark, base, "participants")


# --------------------------------------------------------- player histories


def player_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return players.player_win_streaks(t.participants, t.matches)


def player_sessions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return players.player_sessions(t.participants, t.matches)


def player_recent_form(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return players.player_recent_form(t.participants, t.matches)


# ------------------------------------------------------- graphs and models


def coplay_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.coplay_components(Tables(spark, root).participants)


def player_win_graph_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.player_win_graph_rank(Tables(spark, root).participants)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return models.win_probability_model(Tables(spark, root).participants)


def champion_archetype_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.champion_archetype_clusters(Tables(spark, root).participants)


# --------------------------------------------------------------- streaming


def _stream_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the document stream over the landed match pages into a fresh log; read it."""
    base = scratch_dir(spark, "document_stream")
    stream.run_document_stream(spark, Tables(spark, root).path("match_pages"), f"{base}/log", f"{base}/_checkpoint")
    return stream.read_log(spark, f"{base}/log")


def stream_ingest_match_documents(spark: SparkSession, root: str) -> DataFrame:
    return stream.current_participants(_stream_log(spark, root))


def stream_matches_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matches per start hour, over what the hour stream has logged."""
    base = scratch_dir(spark, "match_hours")
    statistics.run_hour_stream(spark, Tables(spark, root).path("match_pages"), f"{base}/log", f"{base}/_checkpoint")
    return statistics.matches_per_hour(spark, f"{base}/log")


def stream_champion_stats(spark: SparkSession, root: str) -> DataFrame:
    """Champion statistics over what the champion stream has logged."""
    base = scratch_dir(spark, "champion_documents")
    statistics.run_champion_stream(spark, Tables(spark, root).path("match_pages"), f"{base}/log", f"{base}/_checkpoint")
    return statistics.champion_stats(spark, f"{base}/log")


def ladder_lp_changes(spark: SparkSession, root: str) -> DataFrame:
    return ladder.ladder_lp_changes(Tables(spark, root).ladder_pages)


def dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard refresh: every statement's rows written as a table, and how many there are."""
    t = Tables(spark, root)
    folder = scratch_dir(spark, "dashboard")
    games = stored(dashboard.player_games(t.participants), "player-games")
    made = dashboard.write_reports(dashboard.reports(t.participants, t.players, t.matches, games), folder)
    return dashboard.report_sizes(made | dashboard.write_reports(dashboard.report_views(made), folder))


def dashboard_results(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard refresh with the audits: all values of all reports, each also written as a table."""
    require_inputs(spark, root, storage.STORED)
    t = Tables(spark, root)
    games = stored(dashboard.player_games(t.participants), "player-games")
    shown = dashboard.reports(t.participants, t.players, t.matches, games)
    shown["duplicate_key_audit"] = quality.duplicate_key_audit(t.players, t.matches, t.participants, games)
    shown["orphan_audit"] = quality.orphan_audit(t.participants, t.matches, t.players, games)
    shown["participants_per_match"] = quality.participants_per_match(t.participants)
    made = {name: shown[name] for name in dashboard.RESULT_REPORTS}
    return dashboard.report_values(dashboard.write_reports(made, scratch_dir(spark, "dashboard")))


# -------------------------------------------- SQL over the tables by name


def sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """A statement over the stored tables by name: champions that win with less gold than winners mostly have."""
    return views.sql_over_views(spark, root, views.FRUGAL_CHAMPIONS_SQL, {"min_wins": 5})


def metric_pairs(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.metric_pairs_all(Tables(spark, root).participants)


def champion_pick_rate_by_patch(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return breakdowns.champion_pick_rate_by_patch(t.participants, t.matches)


def player_role_stats(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.player_role_stats(Tables(spark, root).participant_batch)


# ------------------------------------------------- upkeep of stored tables


def plan_next_match_fetches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upkeep.plan_next_match_fetches(t.history_pages, t.match_pages)


def reconcile_stored_participants(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upkeep.reconcile_stored_participants(t.participants, t.match_pages)


def repair_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored tables into a fresh folder; returns the participant rows that remain."""
    t = Tables(spark, root)
    stored = (declared_columns(getattr(t, name), name) for name in ("players", "matches", "participants"))
    folder = scratch_dir(spark, "repaired")
    return upkeep.repair_stored_tables(spark, *stored, _database_for(root) + "_repaired", folder)["participants"]


def backfill_participant_details(spark: SparkSession, root: str) -> DataFrame:
    """Add team, position and farm to the stored participants; returns the extended table."""
    t = Tables(spark, root)
    stored = declared_columns(t.participants, "participants")
    database, folder = _database_for(root) + "_details", scratch_dir(spark, "details")
    return upkeep.backfill_participant_details(spark, stored, t.match_pages, t.participant_batch, database, folder)["participants"]


def refresh_regional_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Extract three regions and merge them into the stored tables; returns the merged participants."""
    t = Tables(spark, root)
    pages = {name: getattr(t, name) for name in ("ladder_pages", "history_pages", "match_pages")}
    stored = {name: declared_columns(getattr(t, name), name) for name in ("participants", "matches", "players")}
    folder = scratch_dir(spark, "regions")
    return upkeep.refresh_regional_dataset(spark, pages, stored, _database_for(root) + "_regions", folder)["participants"]


# ---------------------------------------------- ladders and players over time


def ladder_membership_periods(spark: SparkSession, root: str) -> DataFrame:
    return ladder_history.ladder_membership_periods(Tables(spark, root).ladder_snapshots)


def ladder_points_at_match(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ladder_history.ladder_points_at_match(t.participants, t.matches, t.ladder_snapshots)


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return players.player_directory(t.players, t.match_pages)


def player_elo_by_period(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.player_elo_by_period(t.participants, t.matches)


def player_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return activity.player_retention_curve(t.participants, t.matches)


def player_sketches_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Store one summary for each day, and answer ranges of 1, 7 and 28 days from them."""
    t = Tables(spark, root)
    folder = scratch_dir(spark, "daily_players")
    activity.daily_player_summaries(t.participants, t.matches).write.parquet(folder)
    return activity.activity_by_range(spark.read.parquet(folder))


# -------------------------------------------------------- champions in depth


def champion_item_sets(spark: SparkSession, root: str) -> DataFrame:
    return champions.champion_item_sets(Tables(spark, root).participant_batch)


def champion_strength_adjusted(spark: SparkSession, root: str) -> DataFrame:
    return champions.champion_strength_adjusted(Tables(spark, root).participants)


def champion_win_rate_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return champions.champion_win_rate_shifts(t.participants, t.matches)


def duo_synergy_network(spark: SparkSession, root: str) -> DataFrame:
    return champions.duo_synergy_network(Tables(spark, root).match_pages)
