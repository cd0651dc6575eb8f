"""Declared schemas of the statistics feed's seven tables.

Types are declared, never inferred: ``GAME_ID`` stays text with its leading
zeros, seasons are ``YYYY-YY`` text whose order is time order, and
percentages are 0-1 fractions stored as doubles.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {"L": LongType(), "D": DoubleType(), "S": StringType(), "B": BooleanType(), "T": TimestampType()}


def _schema(spec: str) -> StructType:
    """Build a schema from 'NAME:T' pairs separated by whitespace."""
    fields = []
    for item in spec.split():
        name, code = item.split(":")
        fields.append(StructField(name, _TYPES[code], True))
    return StructType(fields)


TEAMS = _schema(
    "id:L full_name:S abbreviation:S nickname:S city:S state:S year_founded:L league_id:L"
)

PLAYERS = _schema("id:L full_name:S first_name:S last_name:S is_active:B")

TEAM_SEASON_BASE = _schema(
    "TEAM_ID:L TEAM_NAME:S GP:L W:L L:L W_PCT:D MIN:D FGM:L FGA:L FG_PCT:D "
    "FG3M:L FG3A:L FG3_PCT:D FTM:L FTA:L FT_PCT:D OREB:L DREB:L REB:L AST:L "
    "TOV:L STL:L BLK:L PF:L PTS:L PLUS_MINUS:L GP_RANK:L W_RANK:L PTS_RANK:L "
    "REB_RANK:L AST_RANK:L TOV_RANK:L SEASON:S EXTRACTED_AT:T"
)

TEAM_SEASON_ADVANCED = _schema(
    "TEAM_ID:L TEAM_NAME:S GP:L W:L L:L W_PCT:D MIN:D OFF_RATING:D DEF_RATING:D "
    "NET_RATING:D AST_PCT:D AST_TO:D OREB_PCT:D DREB_PCT:D REB_PCT:D TM_TOV_PCT:D "
    "EFG_PCT:D TS_PCT:D PACE:D PIE:D POSS:L OFF_RATING_RANK:L DEF_RATING_RANK:L "
    "NET_RATING_RANK:L SEASON:S EXTRACTED_AT:T"
)

PLAYER_SEASON_BASE = _schema(
    "PLAYER_ID:L PLAYER_NAME:S NICKNAME:S TEAM_ID:L TEAM_ABBREVIATION:S AGE:L GP:L "
    "W:L L:L W_PCT:D MIN:D FGM:L FGA:L FG_PCT:D FG3M:L FG3A:L FG3_PCT:D FTM:L "
    "FTA:L FT_PCT:D OREB:L DREB:L REB:L AST:L TOV:L STL:L BLK:L PF:L PTS:L "
    "PLUS_MINUS:L DD2:L GP_RANK:L MIN_RANK:L PTS_RANK:L REB_RANK:L AST_RANK:L "
    "TEAM_COUNT:L SEASON:S EXTRACTED_AT:T"
)

PLAYER_SEASON_ADVANCED = _schema(
    "PLAYER_ID:L PLAYER_NAME:S NICKNAME:S TEAM_ID:L TEAM_ABBREVIATION:S AGE:L GP:L "
    "W:L L:L W_PCT:D MIN:D E_OFF_RATING:D OFF_RATING:D E_DEF_RATING:D DEF_RATING:D "
    "E_NET_RATING:D NET_RATING:D AST_PCT:D AST_TO:D OREB_PCT:D DREB_PCT:D REB_PCT:D "
    "TM_TOV_PCT:D EFG_PCT:D TS_PCT:D USG_PCT:D PACE:D PIE:D POSS:L TS_PCT_RANK:L "
    "USG_PCT_RANK:L NET_RATING_RANK:L TEAM_COUNT:L SEASON:S EXTRACTED_AT:T"
)

GAME_LOGS = _schema(
    "SEASON_ID:S TEAM_ID:L TEAM_ABBREVIATION:S TEAM_NAME:S GAME_ID:S GAME_DATE:S "
    "MATCHUP:S WL:S MIN:L FGM:L FGA:L FG_PCT:D FG3M:L FG3A:L FG3_PCT:D FTM:L FTA:L "
    "FT_PCT:D OREB:L DREB:L REB:L AST:L STL:L BLK:L TOV:L PF:L PTS:L PLUS_MINUS:L "
    "VIDEO_AVAILABLE:L SEASON:S EXTRACTED_AT:T"
)

SCHEMAS: dict[str, StructType] = {
    "teams": TEAMS,
    "players": PLAYERS,
    "team_season_base": TEAM_SEASON_BASE,
    "team_season_advanced": TEAM_SEASON_ADVANCED,
    "player_season_base": PLAYER_SEASON_BASE,
    "player_season_advanced": PLAYER_SEASON_ADVANCED,
    "game_logs": GAME_LOGS,
}

DIMENSION_TABLES = ("teams", "players")
FACT_TABLES = (
    "team_season_base",
    "team_season_advanced",
    "player_season_base",
    "player_season_advanced",
    "game_logs",
)
