"""Test the output and idempotency of the staging and source table jobs."""

import pytest

from matchmart import tables
from matchmart.plans import source_tables
from matchmart.sources.delivered import SourceReader
from matchmart.tables import SOURCE_MATCHES, SOURCE_PLAYERS, SOURCE_STANDINGS
from tests.support import values


def assert_job_idempotent(warehouse, job, *output_tables):
    """Run the job in two loads and assert that the second leaves the given tables unchanged."""
    states = []
    for _ in range(2):
        with warehouse.load() as load:
            result = job(load)
        states.append([values(load.read(table)) for table in output_tables])
    assert all(states[0])
    assert states[0] == states[1]
    return result


def test_only_competitions_with_valid_keys_are_stored(spark, medium_folder, warehouse):
    reader = SourceReader(spark, medium_folder)
    count_columns = {
        SOURCE_STANDINGS: "standings_rows",
        SOURCE_MATCHES: "match_rows",
        SOURCE_PLAYERS: "player_rows",
    }
    sources = (reader.standings, reader.match_results, reader.player_stats)
    report_df = assert_job_idempotent(
        warehouse,
        lambda load: source_tables.set_up_sources(load, *sources),
        *count_columns,
    )
    assert set(values(report_df, "passed")) == {(False,), (True,)}
    for table, count_column in count_columns.items():
        stored_counts_df = warehouse.read(table).groupBy("competition_id").count()
        passed_df = report_df.filter(f"passed AND {count_column} > 0")
        assert values(stored_counts_df) == values(
            passed_df, "competition_id", count_column
        )
    player_ids = values(warehouse.read(SOURCE_PLAYERS), "player_id")
    assert len(set(player_ids)) == len(player_ids)
    assert (
        warehouse.read(SOURCE_MATCHES)
        .drop("drop_date")
        .exceptAll(reader.match_results)
        .isEmpty()
    )
