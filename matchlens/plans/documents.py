"""Jobs over the decoded match documents: builders, quality checks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import builders, events, profile, purchases, quality, teamfights
from ..session import scratch_path
from ..sources.tables import read_table
from .outputs import deliver

DEFAULT_SEARCH = "torel"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return builders.documents(read_table(spark, root, "parsed_matches"))


def parsed_match_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per decoded file: expected and decoded ids, players and total position samples."""
    d = documents(spark, root)
    samples = F.aggregate(
        F.transform(F.col("players.position_log"), lambda log: builders.series_size(log).cast("bigint")),
        F.lit(0).cast("bigint"), lambda a, b: a + b,
    )
    return builders.distinct_docs(d.select(
        "source_file", "expected_match_id", "match_id",
        builders.series_size(F.col("players.player_id")).cast("int").alias("players"),
        F.coalesce(samples, F.lit(0).cast("bigint")).alias("samples"),
    ))


def match_event_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the event table of all documents (returned) and, beside it, the entries that can't be read.

    Both go below ``output``, by default a new folder in the shared working folder.
    """
    entries = events.log_entries(documents(spark, root))
    unreadable = entries.filter("event_seconds IS NULL").drop("event_seconds", "name")
    return deliver(spark, entries.filter("event_seconds IS NOT NULL"), {"unreadable": unreadable}, output or scratch_path(spark, "events"))


def objective_timeline(spark: SparkSession, root: str) -> DataFrame:
    return events.objective_timeline(documents(spark, root))


def purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    return purchases.purchase_orders(documents(spark, root))


def teamfight_report(spark: SparkSession, root: str) -> DataFrame:
    return teamfights.teamfight_report(documents(spark, root))


def build_match(spark: SparkSession, root: str) -> DataFrame:
    return builders.build_match(documents(spark, root))


def build_player_match(spark: SparkSession, root: str) -> DataFrame:
    return builders.build_player_match(documents(spark, root))


def build_player_timeseries(spark: SparkSession, root: str) -> DataFrame:
    return builders.build_player_timeseries(documents(spark, root))


def game_clock(spark: SparkSession, root: str) -> DataFrame:
    return builders.game_clock(read_table(spark, root, "player_timeseries"), read_table(spark, root, "matches"))


def check_match_identity(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_match_identity(documents(spark, root))


def check_series_lengths(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_series_lengths(documents(spark, root))


def check_match(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_match(documents(spark, root))


def check_player_match(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_player_match(documents(spark, root))


def lane_efficiency_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.lane_efficiency_outliers(documents(spark, root))


def check_timeseries(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_timeseries(documents(spark, root))


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_samples(documents(spark, root))


def ingest_preview(docs: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` built samples of every expected match by sample index (a quick look at a batch)."""
    built = builders.build_player_timeseries(docs).withColumn(
        "expected_match_id", builders.expected_match_id(F.col("source_file"))
    )
    w = Window.partitionBy("expected_match_id").orderBy("sample_index", "player_id", "source_file")
    return built.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= rows).drop("_n")


def ingest_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """What each expected match would ingest (returned), with the first 10 samples per match as a side output."""
    d = documents(spark, root)
    return deliver(spark, quality.ingest_summary(d), {"preview": ingest_preview(d)}, output)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(documents(spark, root))


def find_player(spark: SparkSession, root: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return profile.find_player(documents(spark, root), q)


def match_roster(spark: SparkSession, root: str, q: str = DEFAULT_SEARCH) -> DataFrame:
    return profile.match_roster(documents(spark, root), q)


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.series_profile(documents(spark, root))


def sample_probes(spark: SparkSession, root: str) -> DataFrame:
    return profile.sample_probes(documents(spark, root))


def tick_rate(spark: SparkSession, root: str) -> DataFrame:
    return profile.tick_rate(documents(spark, root))


def player_card(spark: SparkSession, root: str) -> DataFrame:
    return profile.player_card(documents(spark, root))


def player_log_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.player_log_profile(documents(spark, root))


def match_context(spark: SparkSession, root: str) -> DataFrame:
    return profile.match_context(documents(spark, root))
