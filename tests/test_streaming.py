"""Tests that streaming jobs produce correct tables after restarting with an uncommitted batch."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tagloom.plans import preparation_sql, streams_sql
from tagloom.sources.tables import read_table
from tagloom.streaming import totals
from tagloom.streaming.prepare import HOT_ID_SHARDS, prepare_arrivals
from tagloom.streaming.runtime import StreamOptions, await_all
from tests.support import assert_same_table, run_duckdb_query


class StreamRestartHarness:
    """Feeds tables to a stream in two halves, simulating a crash between batch write and commit."""

    def __init__(self, data_dir: str, work_dir: Path):
        self._data_dir, self._folder = data_dir, work_dir
        self.target = str(work_dir / "target")
        self.options = StreamOptions(str(work_dir / "checkpoint"), state_partitions=2)

    def source(self, table: str) -> str:
        return str(self._folder / table)

    def deliver(self, table: str, half: int) -> None:
        arrow_table = pq.read_table(f"{self._data_dir}/{table}.parquet")
        shuffled_indices = np.random.default_rng(0).permutation(len(arrow_table))
        Path(self.source(table)).mkdir(exist_ok=True)
        pq.write_table(
            arrow_table.take(shuffled_indices[half::2]),
            f"{self.source(table)}/{half}.parquet",
        )

    def forget_commits(self) -> None:
        for commit_file in self._folder.glob("checkpoint/*/commits/*"):
            commit_file.unlink()

    def run(self, start_job, *tables: str) -> None:
        for half in (0, 1):
            self.forget_commits()
            for table in tables:
                self.deliver(table, half)
            queries = start_job(*map(self.source, tables), self.target, self.options)
            await_all(*queries if isinstance(queries, tuple) else [queries])


@pytest.fixture
def rehearsal(awkward_data, tmp_path) -> StreamRestartHarness:
    return StreamRestartHarness(awkward_data, tmp_path)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (totals.profile_messages, "stored_messages", streams_sql.LABEL_LENGTH_GRID),
        (totals.score_reviews, "reviews", streams_sql.REVIEW_SCORES),
    ],
    ids=["profile", "reviews"],
)
def test_running_totals_are_correct_after_restart(
    spark, awkward_data, rehearsal, job, table, sql
):
    rehearsal.run(partial(job, spark), table)
    assert_same_table(
        read_table(spark, rehearsal.target).toArrow(),
        run_duckdb_query(awkward_data, sql),
    )


def test_stream_stream_join_retains_unmatched_rows_across_restart(
    spark, awkward_data, rehearsal
):
    rehearsal.run(
        partial(prepare_arrivals, spark, hot_ids=[3]), "messages", "message_categories"
    )
    clean_table = read_table(spark, rehearsal.target).toArrow()
    assert_same_table(
        clean_table, run_duckdb_query(awkward_data, preparation_sql.CLEAN_ROWS)
    )
    quarantine_counts = run_duckdb_query(
        awkward_data, preparation_sql.QUARANTINED_STRINGS
    )["copies"].to_pylist()
    assert read_table(spark, f"{rehearsal.target}_quarantine").count() == sum(
        quarantine_counts
    )
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    state_counts_df = (
        state_reader.load(f"{rehearsal.options.checkpoint}/clean")
        .groupBy("key.field0")
        .count()
    )
    counts_by_id = dict(state_counts_df.collect())
    assert counts_by_id.pop(3) > HOT_ID_SHARDS and max(counts_by_id.values()) == 2
