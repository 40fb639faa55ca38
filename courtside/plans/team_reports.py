"""Team, game and feed-mix reports over a stored event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import forecast as fc
from courtside.operators import impact as im
from courtside.operators import lineups as ln
from courtside.operators import models as md
from courtside.operators import possessions as pos
from courtside.operators import ratings as rt
from courtside.operators import team_stats as ts
from courtside.operators import timeline as tl
from courtside.session import checkpoint_dir, scratch_path
from courtside.sources.tables import read_event_store, read_table, write_table


def team_box_score(spark: SparkSession, store: str) -> DataFrame:
    return ts.team_box_score(read_event_store(spark, store))


def game_final_scores(spark: SparkSession, store: str) -> DataFrame:
    return ts.game_final_scores(read_event_store(spark, store), read_table(spark, store, "game"))


def team_standings(spark: SparkSession, store: str) -> DataFrame:
    return ts.team_standings(game_final_scores(spark, store), read_table(spark, store, "team"))


def home_away_splits(spark: SparkSession, store: str) -> DataFrame:
    return ts.home_away_splits(game_final_scores(spark, store))


def team_possessions_and_ratings(spark: SparkSession, store: str) -> DataFrame:
    return ts.team_possessions_and_ratings(team_box_score(spark, store))


def rebound_split(spark: SparkSession, store: str) -> DataFrame:
    return ts.rebound_split(read_event_store(spark, store))


def turnover_breakdown(spark: SparkSession, store: str) -> DataFrame:
    return ts.turnover_breakdown(read_event_store(spark, store))


def event_type_counts(spark: SparkSession, store: str) -> DataFrame:
    return ts.event_type_counts(read_table(spark, store, "game_event"))


def game_score_timeline(spark: SparkSession, store: str) -> DataFrame:
    return tl.game_score_timeline(tl.scoring_plays(read_event_store(spark, store), read_table(spark, store, "game")))


def scoring_runs(spark: SparkSession, store: str) -> DataFrame:
    return tl.scoring_runs(tl.scoring_plays(read_event_store(spark, store), read_table(spark, store, "game")))


def team_elo_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Every team's Elo rating and games rated after replaying the decided games."""
    events = read_event_store(spark, store)
    game = read_table(spark, store, "game")
    games = rt.decided_games(ts.game_final_scores(events, game), game)
    return rt.elo_ratings(games, read_table(spark, store, "team"))


def team_elo_by_season(spark: SparkSession, store: str, reset: float = 0.25) -> DataFrame:
    """Every team's Elo rating at the start and end of each season, past seasons included."""
    game, team = read_table(spark, store, "game"), read_table(spark, store, "team")
    current = rt.decided_games(ts.game_final_scores(read_event_store(spark, store), game), game)
    past, seasons = read_table(spark, store, "past_game"), read_table(spark, store, "game_season")
    return rt.elo_by_season(rt.season_games(past, current, seasons, team), team, reset)


def win_probability_model(spark: SparkSession, store: str) -> DataFrame:
    """Home win probability after every scoring play."""
    events = read_event_store(spark, store)
    game = read_table(spark, store, "game")
    timeline = tl.game_score_timeline(tl.scoring_plays(events, game))
    return md.win_probability(timeline, ts.game_final_scores(events, game), md.game_bounds(events.game_event))


def possession_sequences(spark: SparkSession, store: str) -> DataFrame:
    """Each game's possessions with their team, time span, events and points."""
    return pos.possession_sequences(read_event_store(spark, store))


def _topic_intervals(spark: SparkSession, store: str) -> DataFrame:
    from courtside.plans.ingest import accepted_events

    # Several branches of the plan read the events, so the topic is decoded once for all of them.
    checkpoint_dir(spark)
    columns = ["eventId", "gameId", "timestamp", "teamId", "playerId", "eventType", "enteringPlayerId", "leavingPlayerId"]
    return pos.on_court_intervals(accepted_events(spark, store).select(*columns).checkpoint())


def minutes_played(spark: SparkSession, store: str) -> DataFrame:
    """Playing time per player and game from the substitutions on the topic."""
    return pos.minutes_played(_topic_intervals(spark, store))


def plus_minus(spark: SparkSession, store: str) -> DataFrame:
    """Point differential per player and game while on court, from the topic.

    The accepted events feed both the on-court intervals and the score
    timeline, so the columns they need are written once to the checkpoint
    folder instead of decoding the topic twice.
    """
    from courtside.plans.ingest import accepted_events

    checkpoint_dir(spark)
    columns = ["eventId", "gameId", "timestamp", "teamId", "playerId", "eventType", "shotType", "madeShot",
               "enteringPlayerId", "leavingPlayerId"]
    events = accepted_events(spark, store).select(*columns).checkpoint()
    game = read_table(spark, store, "game")
    timeline = tl.game_score_timeline(tl.scoring_plays_wide(events, game)).checkpoint()
    return pos.plus_minus(pos.on_court_intervals(events).checkpoint(), timeline, game)


def lineup_stints(spark: SparkSession, store: str) -> DataFrame:
    """Each team's stints between substitutions with players on court and points for and against."""
    from courtside.plans.ingest import accepted_events

    checkpoint_dir(spark)
    columns = ["eventId", "gameId", "timestamp", "teamId", "playerId", "eventType", "shotType", "madeShot",
               "enteringPlayerId", "leavingPlayerId"]
    events = accepted_events(spark, store).select(*columns).checkpoint()
    game = read_table(spark, store, "game")
    # Intervals and the score timeline feed several branches of the plan; writing
    # them once keeps each branch from recomputing their scans.
    timeline = tl.game_score_timeline(tl.scoring_plays_wide(events, game)).checkpoint()
    intervals = pos.on_court_intervals(events).checkpoint()
    return pos.lineup_stints(intervals, events, timeline, game)


def _court_inputs(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Accepted topic events, decoded once, and the starting fives of all games."""
    from courtside.plans.ingest import accepted_events

    checkpoint_dir(spark)
    events = accepted_events(spark, store).select(*ln.EVENT_COLUMNS).checkpoint()
    return events, ln.starting_fives(read_table(spark, store, "starting_lineup"), read_table(spark, store, "game"))


def starter_stints_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Write ``lineup_stints``, followed from the official starters, and ``games_without_fives``,
    the games left out because a team has no five starters. Returns the stints."""
    events, fives = _court_inputs(spark, store)
    write_table(ln.games_without_fives(events, fives), output, "games_without_fives")
    stints, plays = ln.court_timeline(events, fives)
    return spark.read.parquet(write_table(ln.stint_points(stints, plays, fives), output, "lineup_stints"))


def starter_stints(spark: SparkSession, store: str) -> DataFrame:
    """Run :func:`starter_stints_job` into a fresh folder under the checkpoint location."""
    return starter_stints_job(spark, store, scratch_path(spark, "stints"))


def lineup_combinations(spark: SparkSession, store: str) -> DataFrame:
    """Which groups of two to five teammates outscore their opponents while on court together."""
    return ln.lineup_combinations(starter_stints(spark, store))


def forecast_game_results(spark: SparkSession, store: str) -> DataFrame:
    """Each game's chance of a home win, from the results of earlier days."""
    past, game = read_table(spark, store, "past_game"), read_table(spark, store, "game")
    return fc.forecast_home_wins(fc.scheduled_games(past, game, game_final_scores(spark, store)))


def player_impact_ratings(spark: SparkSession, store: str, ridge: float = 1000.0) -> DataFrame:
    """Each player's effect on scoring in attack and defence, adjusted for everyone on court."""
    return im.player_impact(*ln.court_timeline(*_court_inputs(spark, store)), ridge)


def game_sessions(spark: SparkSession, store: str, gap_ms: int = 600_000) -> DataFrame:
    """Activity sessions of each game's stored events, split at event-time gaps
    over ``gap_ms``: the batch counterpart of the live sessions view."""
    from pyspark.sql import functions as F

    from courtside.streaming.live import sessionize

    events = read_table(spark, store, "game_event").where(F.col("gameId").isNotNull() & F.col("timestamp").isNotNull())
    minute = F.floor(F.col("timestamp") / 60000)
    per_minute = events.groupBy("gameId", minute.alias("_m")).agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("events")
    )
    return sessionize(per_minute.drop("_m"), gap_ms).select("gameId", "session_start", "session_end", "events")
