"""Test queries against hand-computed results on synthetic data with nulls, ties and duplicates."""

from datetime import date, datetime

import pytest

from matchmart.catalog import all_queries
from tests.support import write_source_tables, values


def day(day_of_month, year=2021):
    return date(year, 8, day_of_month)


def make_nightly_timestamp(day_of_month):
    return datetime(2021, 8, day_of_month, 2)


def make_match_file_rows(day_of_month, *lines):
    return [
        (1, day(day_of_month), "matches", line_no, text)
        for line_no, text in enumerate(lines, 1)
    ]


INPUT_ROWS = {
    "seasons": [("s1", day(1)), ("s2", day(1, 2022))],
    "competitions": [
        (1, "North", "N", "s1"),
        (2, "North", None, "s2"),
        (3, "South", "N", "lost"),
    ],
    "standings": [
        (1, "A", 1, 4, 2, 1, 1, 5, 4, 1, 7),
        (1, "A", 2, 1, 1, 0, 0, 2, 0, 2, 3),
        (1, "B", 2, 4, 1, 1, 2, 4, 5, -1, 1),
        {"competition_id": 1, "team": "C", "pts": 300},
        *[{"competition_id": 1}] * 2,
        *({"competition_id": 2, "team": team} for team in "AB"),
    ],
    "match_results": [
        (1, 1, day(7), "A", "2:0", "B", make_nightly_timestamp(7)),
        (2, 1, day(7), "A", "02:1", "B", make_nightly_timestamp(10)),
        (3, 1, day(9), "B", "0:0", "A", make_nightly_timestamp(9)),
        (4, 1, None, "B", "3:1", "A", make_nightly_timestamp(9)),
        (5, 1, day(14), "A", "P-P", "C", make_nightly_timestamp(14)),
        (6, 1, day(14), "a", "1:0", None, make_nightly_timestamp(14)),
        (7, 2, day(6, 2022), "A", "0:1", "B", make_nightly_timestamp(14)),
        (8, 9, day(6, 2022), "A", "1:0", "B", make_nightly_timestamp(14)),
    ],
    "player_stats": [
        *[(1, "A", "9", "Ann", "Forward", "3", "1", "2", "1", "0", "0")] * 2,
        (1, "A", " 7", "Bo", "Forward", "9", "", "6", None, "2.0", "99999999999"),
        (1, "B", "300", "Cy", "Defender", "4", "0", "-1", "0", "1", "0"),
        (1, "Z", "1", None, "Goalkeeper", *"000000"),
    ],
    "load_log": [
        (1, 1, make_nightly_timestamp(1), None, "SUCCESS", None),
        (2, 1, make_nightly_timestamp(2), None, "FAILED", "disk"),
        (3, 1, make_nightly_timestamp(2), None, "FAILED", None),
        (4, 1, make_nightly_timestamp(5), None, "SUCCESS", None),
        (5, 1, make_nightly_timestamp(6), None, "SUCCESS", None),
        (6, 1, make_nightly_timestamp(7), None, "FAILED", None),
        (7, 2, make_nightly_timestamp(1), None, "SUCCESS", None),
    ],
    "csv_lines": [
        *make_match_file_rows(
            1, "﻿match_date,home_team,score,away_team\r", ",A,1:0,B", ",A,1:0,B\r", ""
        ),
        *make_match_file_rows(2, "Date;Home", ",A,1:0,B", "y;A"),
    ],
}

FIRST_SEASON = (4, 3, 1, 0, 9, 2.25)
SECOND_SEASON = (1, 0, 0, 1, 1, 1.0)
EXPECTED_ROWS = {
    "home_away_performance": [
        (1, "A", 2, 0, 0, 0, 1, 1, 3.0, 0.5, 2.5),
        (1, "B", 1, 1, 0, 0, 0, 2, 2.0, 0.0, 2.0),
        (2, "A", 0, 0, 1, 0, 0, 0, 0.0, None, None),
        (2, "B", 0, 0, 0, 1, 0, 0, None, 3.0, None),
    ],
    "team_weak_points": [
        (1, "A", 4, 2, 1, 4, 1.0, 2.0, 2),
        (1, "B", 4, 1, 2, 5, 1.25, 0.5, 1),
        (2, "A", 1, 0, 1, 1, 1.0, 0.0, 1),
        (2, "B", 1, 1, 0, 0, 0.0, None, 2),
    ],
    "team_streaks": [
        (1, "A", 2, 3, 0, 1),
        (1, "B", 0, 1, 2, 1),
        (2, "A", 0, 0, 1, 1),
        (2, "B", 1, 1, 0, 0),
    ],
    "league_table_by_week": [
        (1, day(8), "A", 1, 2, 6, 4, 3),
        (1, day(8), "B", 2, 2, 0, 1, -3),
        (1, day(15), "A", 1, 3, 7, 4, 3),
        (1, day(15), "B", 2, 3, 1, 1, -3),
        (2, day(7, 2022), "A", 2, 1, 0, 0, -1),
        (2, day(7, 2022), "B", 1, 1, 3, 1, 1),
    ],
    "season_over_season": [
        ("North", "A", "s1", 4, 1.75, None, None),
        ("North", "A", "s2", 1, 0.0, 1.75, -1.75),
        ("North", "B", "s1", 4, 1.0, None, None),
        ("North", "B", "s2", 1, 3.0, 1.0, 2.0),
    ],
    "goals_rollup": [
        ("all", None, None, 5, 3, 1, 1, 10, 2.0),
        ("country", None, None, *SECOND_SEASON),
        ("country", "N", None, *FIRST_SEASON),
        ("country_season", None, "s2", *SECOND_SEASON),
        ("country_season", "N", "s1", *FIRST_SEASON),
        ("season", None, "s1", *FIRST_SEASON),
        ("season", None, "s2", *SECOND_SEASON),
    ],
    "head_to_head": [("North", "A", "B", 5, 2, 1, 2, 5, 5, day(6, 2022))],
    "score_corrections": [(1, day(7), "A", "B", 2, "2:0", "2:1", 3)],
    "fact_preview": [
        (1, 1, day(7), "A", "B", 2, 0),
        (2, 1, day(7), "A", "B", 2, 1),
        (3, 1, day(9), "B", "A", 0, 0),
        (4, 1, None, "B", "A", 3, 1),
        (7, 2, day(6, 2022), "A", "B", 0, 1),
    ],
    "player_fact_preview": [
        *[(1, "A", "Ann", 9, "Forward", 2, 3)] * 2,
        (1, "A", "Bo", 7, "Forward", 6, 9),
        (1, "B", "Cy", 300, "Defender", -1, 4),
    ],
    "goals_per_appearance": [
        (1, "Ann", 9, "Forward", 4, 6, 2 / 3, 1),
        (1, "Bo", 7, "Forward", 6, 9, 2 / 3, 2),
    ],
    "squad_report": [
        (1, "A", 2, 10, 2, 2, 0, 0, 6, 0.6),
        (1, "B", 1, -1, 0, 0, 1, 0, -1, None),
    ],
    "duplicate_teams": [(1, None, 2), (1, "A", 2)],
    "orphan_teams": [
        (1, "away", None, 1),
        (1, "home", "a", 1),
        (1, "player", "Z", 1),
        (9, "away", "B", 1),
        (9, "home", "A", 1),
    ],
    "check_primary_keys": [
        ("competition_id", 3, 0, True),
        ("load_id", 7, 0, True),
        ("match_fixture", 8, 4, False),
        ("match_id", 8, 0, True),
        ("player_at_team", 5, 3, False),
        ("standings_team", 8, 4, False),
        ("version_key", 0, 0, True),
        ("version_start", 0, 0, True),
    ],
    "check_foreign_keys": [
        ("away_team", 7, 1, 1, False),
        ("competition_season", 3, 1, 1, False),
        ("home_team", 8, 2, 2, False),
        ("match_competition", 8, 1, 1, False),
        ("player_competition", 5, 0, 0, True),
        ("player_team", 5, 1, 1, False),
        ("version_team", 0, 0, 0, True),
    ],
    "fact_load_reconciliation": [
        (1, "match", "bad_score", 1),
        (1, "match", "loaded", 4),
        (1, "match", "unknown_team", 1),
        (1, "player", "loaded", 4),
        (1, "player", "unknown_team", 1),
        (2, "match", "loaded", 1),
        (9, "match", "no_season", 1),
    ],
    "standings_reconciliation": [
        (1, "A", 0, 0, 0, 0, True, True),
        (1, "B", 0, -3, 0, 0, False, False),
        (1, "C", None, 300, None, None, False, False),
        *((2, team, None, None, None, None, False, False) for team in "AB"),
    ],
    "player_goal_reconciliation": [
        (1, "A", 5, 3, 10, -5),
        (1, "B", 4, 1, -1, 5),
        (1, "C", 0, 0, 0, 0),
        (2, "A", 0, 0, 0, 0),
        (2, "B", 1, 0, 0, 1),
    ],
    "cleaning_loss_report": [
        *((1, name, 5, 0, 0, 0, 0) for name in ("appearances", "goals", "jersey_no")),
        (1, "penalties", 4, 1, 0, 0, 0),
        (1, "red_cards", 4, 0, 0, 1, 0),
        (1, "substitutions", 4, 0, 1, 0, 0),
        (1, "yellow_cards", 4, 0, 0, 0, 1),
    ],
    "csv_file_audit": [
        (1, day(1), "matches", True, 3, 1, 1, 1),
        (1, day(2), "matches", False, 2, 0, 1, 0),
    ],
    "drop_changes": [(1, day(2), "matches", day(1), 1, 1, 2)],
    "latest_runs": [
        (2, 1, 5, False, make_nightly_timestamp(2), None, "FAILED", "disk"),
        (3, 1, 4, True, make_nightly_timestamp(2), None, "FAILED", None),
        (4, 1, 3, True, make_nightly_timestamp(5), None, "SUCCESS", None),
        (5, 1, 2, True, make_nightly_timestamp(6), None, "SUCCESS", None),
        (6, 1, 1, True, make_nightly_timestamp(7), None, "FAILED", None),
        (7, 2, 1, True, make_nightly_timestamp(1), None, "SUCCESS", None),
    ],
    "run_outages": [
        (2, 1, make_nightly_timestamp(2), 2, "disk", make_nightly_timestamp(5)),
        (6, 1, make_nightly_timestamp(7), 1, None, None),
    ],
    "missed_runs": [(1, day(3), day(4), 2)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_source_tables(tmp_path_factory.mktemp("worked"), **INPUT_ROWS)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, name):
    assert values(all_queries()[name](spark, folder)) == EXPECTED_ROWS[name]


def test_column_rules_report_only_expected_violations(spark, folder):
    report = values(all_queries()["check_column_rules"](spark, folder))
    assert len(report) == 23
    assert [rule for rule in report if rule[-1]] == [
        ("match_results", "away_team", "not_null", 1),
        ("player_stats", "jersey_no", "range", 1),
        ("player_stats", "player", "not_null", 1),
        ("standings", "pts", "range", 1),
        ("standings", "team", "not_null", 2),
    ]
