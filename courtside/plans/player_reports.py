"""Player box scores, leaders, season reports and shot reports over a stored event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from courtside.functions.scoring import COMPAT, STANDARD
from courtside.operators import box_score as bs
from courtside.operators import graph as gr
from courtside.operators import models as md
from courtside.operators import player_stats as ps
from courtside.operators import shots as sh
from courtside.operators.events import attach_own_details
from courtside.plans.ingest import Dimensions, write_event_tables
from courtside.schema import STORED_DETAIL_TABLES
from courtside.session import scratch_path
from courtside.sources.jdbc import read_events_jdbc, read_jdbc, write_jdbc
from courtside.sources.tables import EventStore, read_event_store, read_table, write_table
from courtside.sources.versions import NewVersion


def box_score(spark: SparkSession, store: str) -> DataFrame:
    """Box score per player and game under the compat rules."""
    return bs.box_score(read_event_store(spark, store), COMPAT)


def box_score_standard(spark: SparkSession, store: str) -> DataFrame:
    """Box score per player and game under ordinary scoring."""
    return bs.box_score(read_event_store(spark, store), STANDARD)


def best_player_per_game(spark: SparkSession, store: str) -> DataFrame:
    """Each game's top scorers under the compat rules, ties kept."""
    return bs.best_player_per_game(box_score(spark, store))


def best_player_standard(spark: SparkSession, store: str) -> DataFrame:
    """Each game's top scorers under ordinary scoring, ties kept."""
    return bs.best_player_per_game(box_score_standard(spark, store))


def leaders_preview(spark: SparkSession, store: str) -> DataFrame:
    """The first twenty compat leaders, ordered by game then player."""
    return bs.leaders_preview(best_player_per_game(spark, store))


def leader_rule_differences(spark: SparkSession, store: str) -> DataFrame:
    """Games whose top scorers change between compat and ordinary scoring."""
    events = read_event_store(spark, store)
    return bs.leader_rule_differences(bs.box_score(events, COMPAT), bs.box_score(events, STANDARD))


def player_statistics_job(
    spark: SparkSession,
    store: str,
    output: str,
    rules: str = COMPAT,
    preview_rows: int = 20,
    show: bool = True,
) -> DataFrame:
    """The analysis job: overwrite ``player_statistics`` in ``output`` and print leaders.

    The box score is computed once and written; the leader report then reads
    the written table instead of recomputing the joins and the aggregate.
    Returns the written table.
    """
    table = bs.box_score(read_event_store(spark, store), rules)
    path = write_table(table, output, "player_statistics", mode="overwrite")
    written = spark.read.parquet(path)
    if show:
        print("Best player in each game:")
        bs.leaders_preview(bs.best_player_per_game(written), preview_rows).show(preview_rows, truncate=False)
    return written


def player_statistics_table(spark: SparkSession, store: str) -> DataFrame:
    """Run :func:`player_statistics_job` into a fresh folder under the checkpoint
    location and return the table it wrote."""
    return player_statistics_job(spark, store, scratch_path(spark, "player-statistics"), show=False)


def shooting_percentages(spark: SparkSession, store: str) -> DataFrame:
    """Declared shooting percentages of each standard box-score row."""
    return ps.shooting_percentages(box_score_standard(spark, store))


def assist_percentage(spark: SparkSession, store: str) -> DataFrame:
    """Each player's share of roster teammates' made field goals they assisted."""
    events = read_event_store(spark, store)
    return ps.assist_percentage(events, bs.box_score(events, STANDARD), read_table(spark, store, "player"))


def declared_statistics(events: EventStore, player: DataFrame, as_of: str | None = None) -> DataFrame:
    """The declared 24-column statistics rows over given frames; ``as_of`` defaults to the current time."""
    stamp = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    return ps.player_statistics_declared(events, bs.box_score(events, STANDARD), player, stamp)


def player_statistics_declared(spark: SparkSession, store: str, as_of: str | None = None) -> DataFrame:
    """The declared statistics rows of a store."""
    return declared_statistics(read_event_store(spark, store), read_table(spark, store, "player"), as_of)


def player_statistics_declared_job(spark: SparkSession, store: str, output: str, as_of: str | None = None) -> DataFrame:
    """Write ``player_statistics`` in its declared column types and order; return it."""
    path = write_table(player_statistics_declared(spark, store, as_of), output, "player_statistics", mode="overwrite")
    return spark.read.parquet(path)


def streamed_statistics_job(spark: SparkSession, dims: Dimensions, output: str, as_of: str | None = None) -> DataFrame:
    """Publish the event tables of a continuously fed store and the ``player_statistics`` computed from
    them as one version, and print each game's top scorers."""
    version = NewVersion(spark, output)
    write_event_tables(spark, output, dims.team, version)
    table = declared_statistics(read_event_store(spark, version.path), dims.player, as_of)
    written = spark.read.parquet(version.write({"player_statistics": table})["player_statistics"])
    version.publish()
    bs.leaders_preview(bs.best_player_per_game(written)).show(truncate=False)
    return written


def database_statistics_job(spark: SparkSession, url: str, as_of: str | None = None, **connection: str) -> None:
    """Read the event tables of a database, overwrite its ``player_statistics`` and print each game's top scorers."""
    tables = ("game_event", *STORED_DETAIL_TABLES)
    events = EventStore(**{name: read_events_jdbc(spark, url, name, **connection) for name in tables})
    table = declared_statistics(events, read_jdbc(spark, url, "player", **connection), as_of)
    write_jdbc(table, url, "player_statistics", **connection)
    written = read_jdbc(spark, url, "player_statistics", **connection)
    bs.leaders_preview(bs.best_player_per_game(written)).show(truncate=False)


def player_statistics_declared_table(spark: SparkSession, store: str) -> DataFrame:
    return player_statistics_declared_job(spark, store, scratch_path(spark, "player-statistics-declared"))


def season_player_totals(spark: SparkSession, store: str) -> DataFrame:
    return ps.season_player_totals(read_event_store(spark, store))


def season_scoring_leaders_topk(spark: SparkSession, store: str, k: int = 10, min_games: int = 1) -> DataFrame:
    return ps.season_scoring_leaders_topk(season_player_totals(spark, store), read_table(spark, store, "player"), k, min_games)


def player_rolling_points(spark: SparkSession, store: str) -> DataFrame:
    return ps.player_rolling_points(box_score_standard(spark, store), read_table(spark, store, "game"))


def game_leaders_by_category(spark: SparkSession, store: str) -> DataFrame:
    return ps.game_leaders_by_category(ps.per_game_categories(read_event_store(spark, store)))


def double_doubles(spark: SparkSession, store: str) -> DataFrame:
    return ps.double_doubles(ps.per_game_categories(read_event_store(spark, store)))


def foul_breakdown(spark: SparkSession, store: str) -> DataFrame:
    return ps.foul_breakdown(read_event_store(spark, store))


def shot_zone_efficiency(spark: SparkSession, store: str) -> DataFrame:
    return sh.shot_zone_efficiency(read_event_store(spark, store))


def shot_clock_efficiency(spark: SparkSession, store: str) -> DataFrame:
    return sh.shot_clock_efficiency(read_event_store(spark, store))


def shot_distance_quantiles_approx(spark: SparkSession, store: str) -> DataFrame:
    return sh.shot_distance_quantiles(read_event_store(spark, store))


def assist_pairs(spark: SparkSession, store: str) -> DataFrame:
    return sh.assist_pairs(read_event_store(spark, store))


def pass_network(spark: SparkSession, store: str) -> DataFrame:
    return sh.pass_network(read_event_store(spark, store))


def check_shot_consistency(spark: SparkSession, store: str) -> DataFrame:
    return sh.check_shot_consistency(read_event_store(spark, store))


def pass_network_pagerank(spark: SparkSession, store: str) -> DataFrame:
    """Weighted PageRank of players over completed passes."""
    nodes, edges = gr.pass_graph(sh.stored_passes(read_event_store(spark, store)))
    return gr.pagerank(nodes, edges)


def shot_make_model(spark: SparkSession, store: str) -> DataFrame:
    """Make probability of every stored shot."""
    return md.shot_make_model(read_event_store(spark, store).shot_event)


def player_style_clusters(spark: SparkSession, store: str) -> DataFrame:
    """Players grouped into playing styles by their per-game rates."""
    events = read_event_store(spark, store)
    wide = attach_own_details(
        events.game_event.select("eventId", "gameId", "playerId", "eventType"),
        events.details(),
        {"shot_event": ["shotType"], "pass_event": ["passOutcome"]},
    )
    return md.player_style_clusters(md.player_style_features(wide))
