"""The data model: raw input tables, typed source tables, the star schema and the audit trail.

A competition is one league in one season. A team is identified by its name within a competition.
A player is identified by name, jersey number and position, because the sources have no stable
player id.
"""

from functools import partial

from matchmart.schema import Field, Table

TINYINT_RANGE = (0, 255)
SMALLINT_RANGE = (-32768, 32767)
MAX_TEAM_NAME_LENGTH = 50
MAX_ERROR_LENGTH = 4000

TEAM = ("competition_id", "team")
PLAYER = ("player", "jersey_no", "position_name")
FIXTURE = ("competition_id", "match_date", "home_team", "away_team")
DROP = ("competition_id", "drop_date")

# Position, played, won, drawn, lost, goals for, goals against, goal difference and points.
STANDINGS_STATS = ("pos", "pld", "w", "d", "l", "gf", "ga", "gd", "pts")
SEASON_TOTALS = (
    "appearances",
    "substitutions",
    "goals",
    "penalties",
    "yellow_cards",
    "red_cards",
)
PLAYER_NUMERIC_COLUMNS = ("jersey_no", *SEASON_TOTALS)


def key_field(name: str) -> Field:
    """Return a required bigint field for an id or surrogate key."""
    return Field(name, "bigint", required=True)


def team_field(name: str) -> Field:
    """Return a team name field. All team columns share this definition."""
    return Field(name, "string", required=True, max_length=MAX_TEAM_NAME_LENGTH)


def count_fields(*names: str) -> tuple[Field, ...]:
    """Return required bigint fields for counts and sums."""
    return tuple(Field(name, "bigint", required=True) for name in names)


# Tables updated per competition are bucketed by competition to limit the data each update touches.
competition_table = partial(Table, bucketed_by="competition_id")

COMPETITION_ID = key_field("competition_id")
DATE_KEY = Field("date_key", "int", required=True)
DROP_DATE = Field("drop_date", "date")
MATCH_DATE = Field("match_date", "date")
RECEIVED_AT = Field("received_at", "timestamp_ntz")
SCORE = Field("score", "string", required=True)
OUTCOME = Field("outcome", "string", required=True)
PLAYER_NAME = Field("player", "string", required=True, max_length=100)
POSITION_NAME = Field("position_name", "string", required=True, max_length=50)
JERSEY_NO = Field("jersey_no", "int", bounds=TINYINT_RANGE)
GOAL_FIELDS = (
    Field("home_goals", "int", required=True),
    Field("away_goals", "int", required=True),
)
STANDINGS_STAT_FIELDS = tuple(
    Field(name, "int", bounds=SMALLINT_RANGE if name == "gd" else TINYINT_RANGE)
    for name in STANDINGS_STATS
)

# Raw input tables. Their constraints define a valid row; incoming data may violate them.

SEASONS = Table(
    "seasons",
    (
        Field("season_name", "string", required=True),
        Field("start_date", "date", required=True),
    ),
    natural_key=("season_name",),
)
COMPETITIONS = Table(
    "competitions",
    (
        COMPETITION_ID,
        Field("league_name", "string", required=True, max_length=100),
        Field("country", "string", max_length=50),
        Field("season_name", "string", max_length=50),
    ),
    natural_key=("competition_id",),
)
STANDINGS = Table(
    "standings",
    (COMPETITION_ID, team_field("team"), *STANDINGS_STAT_FIELDS),
    natural_key=TEAM,
)
MATCH_RESULTS = Table(
    "match_results",
    (
        key_field("match_id"),
        COMPETITION_ID,
        MATCH_DATE,
        team_field("home_team"),
        SCORE,
        team_field("away_team"),
        RECEIVED_AT,
    ),
    surrogate_key="match_id",
    natural_key=FIXTURE,
)
PLAYER_STATS = Table(
    "player_stats",
    (
        COMPETITION_ID,
        team_field("team"),
        Field("jersey_no", "string", max_length=20),
        PLAYER_NAME,
        POSITION_NAME,
        *(Field(name, "string", max_length=20) for name in SEASON_TOTALS),
    ),
    natural_key=(*TEAM, "player", "jersey_no"),
)
STANDING_SNAPSHOTS = Table(
    "standing_snapshots",
    (
        COMPETITION_ID,
        Field("snapshot_date", "date", required=True),
        RECEIVED_AT,
        team_field("team"),
        *STANDINGS_STAT_FIELDS,
    ),
    natural_key=(*TEAM, "snapshot_date", "received_at"),
)
HISTORY_FIELDS = (
    Field("valid_from", "date", required=True),
    Field("valid_to", "date", required=True),
    Field("is_current", "boolean", required=True),
    Field("current_pts", "int", bounds=TINYINT_RANGE),
    Field("current_pos", "int", bounds=TINYINT_RANGE),
)
TEAM_VERSIONS = Table(
    "team_versions",
    (key_field("team_key"), *STANDINGS.fields, *HISTORY_FIELDS),
    surrogate_key="team_key",
    natural_key=(*TEAM, "valid_from"),
)
CSV_LINES = Table(
    "csv_lines",
    (
        COMPETITION_ID,
        DROP_DATE,
        Field("file_kind", "string", required=True),
        key_field("line_no"),
        Field("line_text", "string", required=True),
    ),
    natural_key=(*DROP, "file_kind", "line_no"),
)
LOAD_LOG = competition_table(
    "load_log",
    (
        key_field("load_id"),
        Field("competition_id", "bigint"),
        Field("load_start", "timestamp_ntz", required=True),
        Field("load_end", "timestamp_ntz"),
        Field("load_status", "string", required=True, max_length=20),
        Field("error_message", "string", max_length=MAX_ERROR_LENGTH),
    ),
    surrogate_key="load_id",
)

# Typed source tables. ``drop_date`` identifies a row's source file, if any.

SOURCE_STANDINGS = competition_table(
    "source_standings", (*STANDINGS.fields, DROP_DATE), natural_key=TEAM
)
SOURCE_MATCHES = competition_table(
    "source_matches", (*MATCH_RESULTS.fields, DROP_DATE), surrogate_key="match_id"
)
SOURCE_PLAYERS = competition_table(
    "source_players",
    (
        key_field("player_id"),
        COMPETITION_ID,
        team_field("team"),
        JERSEY_NO,
        PLAYER_NAME,
        POSITION_NAME,
        *(Field(name, "int") for name in SEASON_TOTALS),
    ),
    surrogate_key="player_id",
)

# The star schema. The date dimension has one row per season, not per day.

DIM_DATE = Table(
    "dim_date",
    (
        DATE_KEY,
        Field("full_date", "date", required=True),
        Field("season_name", "string", required=True, max_length=50),
        Field("season_year_start", "int", required=True),
        Field("season_year_end", "int", required=True),
    ),
    natural_key=("date_key",),
)
DIM_LEAGUE = Table(
    "dim_league",
    (key_field("league_key"), *COMPETITIONS.fields),
    surrogate_key="league_key",
    natural_key=("competition_id",),
)
DIM_TEAM = competition_table(
    "dim_team",
    (key_field("team_key"), *STANDINGS.fields),
    surrogate_key="team_key",
    natural_key=TEAM,
)
DIM_TEAM_HISTORY = DIM_TEAM.with_fields(*HISTORY_FIELDS)
DIM_PLAYER = Table(
    "dim_player",
    (
        key_field("player_key"),
        PLAYER_NAME,
        JERSEY_NO,
        Field("position_name", "string", max_length=50),
    ),
    surrogate_key="player_key",
    natural_key=PLAYER,
    bucketed_by="player",
)
DIM_POSITION = Table(
    "dim_position",
    (
        key_field("position_key"),
        POSITION_NAME,
        Field("position_group", "string", max_length=50),
    ),
    surrogate_key="position_key",
    natural_key=("position_name",),
)
FACT_MATCH_RESULTS = competition_table(
    "fact_match_results",
    (
        key_field("match_id"),
        COMPETITION_ID,
        DATE_KEY,
        key_field("league_key"),
        key_field("home_team_key"),
        key_field("away_team_key"),
        MATCH_DATE,
        *GOAL_FIELDS,
    ),
    surrogate_key="match_id",
    partitioned_by="date_key",
)
FACT_PLAYER_SEASON = competition_table(
    "fact_player_season",
    (
        key_field("player_id"),
        COMPETITION_ID,
        DATE_KEY,
        key_field("league_key"),
        key_field("team_key"),
        key_field("player_key"),
        key_field("position_key"),
        Field("goals", "int", required=True),
        Field("appearances", "int", required=True),
    ),
    surrogate_key="player_id",
    partitioned_by="date_key",
)

# The match fact table for feeds that include teams but no season or league.
FACT_TEAM_MATCHES = competition_table(
    "fact_team_matches",
    tuple(
        f for f in FACT_MATCH_RESULTS.fields if f.name not in ("date_key", "league_key")
    ),
    surrogate_key="match_id",
)

# Dimensions by key column. A fact column ending in that name is a foreign key to the dimension.
DIMENSIONS = {
    "date_key": DIM_DATE,
    "league_key": DIM_LEAGUE,
    "team_key": DIM_TEAM,
    "player_key": DIM_PLAYER,
    "position_key": DIM_POSITION,
}
FACTS = (FACT_MATCH_RESULTS, FACT_PLAYER_SEASON)
STAR_TABLES = (*DIMENSIONS.values(), *FACTS)

# The audit trail: rejected rows, the run log and the alert outbox.

REJECTED_MATCHES = competition_table(
    "rejected_matches", (*MATCH_RESULTS.fields, OUTCOME)
)
REJECTED_PLAYERS = competition_table(
    "rejected_players", (*SOURCE_PLAYERS.fields, OUTCOME)
)
REJECTED_TEAM_MATCHES = competition_table(
    "rejected_team_matches", REJECTED_MATCHES.fields
)
REJECTED_LINES = Table(
    "rejected_lines",
    (*CSV_LINES.fields, Field("reason", "string")),
    partitioned_by="drop_date",
)
RUN_LOG = LOAD_LOG.with_fields(
    DROP_DATE,
    Field("cause", "string"),
    Field("standings_rows", "bigint"),
    Field("match_rows", "bigint"),
    Field("player_rows", "bigint"),
    Field("rejected_rows", "bigint"),
)
OUTBOX = competition_table(
    "alert_outbox",
    (
        key_field("load_id"),
        Field("competition_id", "bigint"),
        Field("subject", "string", required=True),
        Field("body", "string", required=True),
    ),
    natural_key=("load_id",),
)
