"""Test that streams produce the same tables regardless of batching, row order or interruptions."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchmart import tables
from matchmart.sources.delivered import SourceReader
from matchmart.sources.warehouse import Load
from matchmart.streaming import landing, matches, queries, snapshots
from tests.support import make_arrow_table, values

STREAMED_TABLE_BY_QUERY = {
    queries.daily_load_stream: tables.CSV_LINES,
    queries.team_history_stream: tables.STANDING_SNAPSHOTS,
    queries.stream_live_table: tables.MATCH_RESULTS,
    queries.stream_match_facts: tables.MATCH_RESULTS,
    queries.stream_weekly_goals: tables.MATCH_RESULTS,
    queries.stream_load_health: tables.LOAD_LOG,
}


def write_source_file(folder, table, rows):
    """Append one Parquet file to a source table."""
    dataset_dir = Path(folder) / f"{table.name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(dataset_dir.iterdir()))
    pq.write_table(
        make_arrow_table(table.ddl, rows), dataset_dir / f"part-{part_number}.parquet"
    )


def report(match_id, score):
    return (
        match_id,
        1,
        date(2024, 5, 4),
        "Alder",
        score,
        "Birch",
        datetime(2024, 5, 4, match_id),
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, after_publishing
):
    def run_stream():
        return queries.stream_weekly_goals(spark, str(tmp_path), warehouse.root)

    def failing_publish(load, original_publish=Load.publish):
        if after_publishing:
            original_publish(load)
        raise OSError("power cut")

    write_source_file(tmp_path, tables.MATCH_RESULTS, [report(1, "2:0")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Load, "publish", failing_publish)
        run_stream()
    write_source_file(tmp_path, tables.MATCH_RESULTS, [report(2, "1:3")])
    assert values(run_stream(), "matches", "goals") == [(2, 6)]
    assert warehouse.snapshot().version == 2


def test_correction_replaces_score_and_stale_report_is_ignored(
    spark, warehouse, tmp_path
):
    for match_id, score in [(2, "2:0"), (3, "0:1"), (1, "5:5")]:
        write_source_file(tmp_path, tables.MATCH_RESULTS, [report(match_id, score)])
    reports_df = SourceReader(spark, tmp_path).stream(
        tables.MATCH_RESULTS, files_per_batch=1
    )
    matches.update_live_table(warehouse, reports_df)
    live_table_df = warehouse.read(matches.LIVE_TABLE)
    assert values(live_table_df, "team", "pld", "gf", "pts") == [
        ("Alder", 1, 0, 0),
        ("Birch", 1, 1, 3),
    ]
    assert warehouse.snapshot().version == 3


def test_same_day_correction_preserves_surrogate_key(spark, warehouse, tmp_path):
    def make_snapshot(snapshot_day, received_day, pts):
        dates = {
            "snapshot_date": date(2024, 5, snapshot_day),
            "received_at": datetime(2024, 5, received_day),
        }
        return {"competition_id": 1, "team": "Alder", "pos": 1, "pts": pts, **dates}

    def ingest_and_read_history(*rows):
        write_source_file(tmp_path, tables.STANDING_SNAPSHOTS, rows)
        queries.team_history_stream(spark, str(tmp_path), warehouse.root)
        return values(
            warehouse.read(tables.DIM_TEAM_HISTORY), "team_key", "pts", "current_pts"
        )

    (first_key, *_), (second_key, *_) = ingest_and_read_history(
        make_snapshot(1, 1, 3), make_snapshot(8, 8, 6)
    )
    corrected = ingest_and_read_history(
        make_snapshot(8, 9, 4), make_snapshot(4, 10, 5), make_snapshot(15, 15, None)
    )
    assert corrected == [(first_key, 3, 4), (second_key, 4, 4)]
    rejected_df = warehouse.read(snapshots.REJECTED_SNAPSHOTS)
    assert values(rejected_df, "pts", "reason") == [
        (None, "missing_figures"),
        (5, "overtaken"),
    ]
