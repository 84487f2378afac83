"""Tests for CSV files, tables and scratch space. The malformed files are synthetic."""

import csv
import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tagloom import schema
from tagloom.session import run_concurrently, overridden
from tagloom.sources import files, scratch
from tagloom.sources.csv import read_csv, scan_csv
from tagloom.sources.tables import check_no_path_overlap, read_table, write_table
from tagloom.sources.upsert_table import UpsertTable
from tagloom.sources.versions import Versions
from tests.support import to_multiset, get_executed_plan, make_dataframe

HEADER = "id,message,original,genre\n"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_csv_from_stdlib_writer(spark, tmp_path, line_end):
    rows = [
        (1, 'a, "b"\nc\\', " x ", "NA"),
        (2, "", "None ", "news"),
        ("NA", "no id,\nshort"),
    ]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [schema.MESSAGE_COLUMNS, (), *rows]
        )
    assert set(
        to_multiset(read_csv(spark, f"{tmp_path}/in.csv", schema.MESSAGE_COLUMNS))
    ) == {
        (1, 'a, "b"\nc\\', " x ", None),
        (2, None, "None ", "news"),
        (None, "no id,\nshort", None, None),
    }


@pytest.mark.parametrize(
    "content",
    [
        "text,id,original,genre\n1,2,3,4\n",
        "",
        HEADER + "1,a,b,c,d\n",
        HEADER + "x,a,b,c\n",
    ],
)
def test_rejects_malformed_csv(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="in.csv"):
        read_csv(spark, f"{tmp_path}/in.csv", schema.MESSAGE_COLUMNS).collect()


def test_rejects_files_with_different_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,message\n1,2\n")
    (tmp_path / "b.csv").write_text("message,id\n1,2\n")
    with pytest.raises(schema.InputError, match="two headers"):
        scan_csv(spark, str(tmp_path))


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/t")
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        write_table(failing_df, f"{tmp_path}/t")
    assert spark.read.parquet(f"{tmp_path}/t").count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["t"]


def test_catalog_write_replaces_managed_table_without_deleting_it(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA storage LOCATION '{tmp_path}'")
    spark.range(2).write.saveAsTable("storage.numbers")
    write_table(
        spark.range(5).withColumn("odd", col("id") % 2),
        "table:storage.numbers",
        ["odd"],
    )
    table_names = sorted(
        f"table:storage.{table.name}" for table in spark.catalog.listTables("storage")
    )
    assert [read_table(spark, name).count() for name in table_names] == [5, 2]


def test_write_overwrites_tables_but_not_other_paths(spark, tmp_path):
    write_table(
        spark.range(5).withColumn("odd", col("id") % 2), f"{tmp_path}/t", ["odd"]
    )
    assert to_multiset(write_table(spark.range(1), f"{tmp_path}/t")) == {(0,): 1}
    (tmp_path / "notes.txt").write_text("keep me")
    for target_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(target_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    check_no_path_overlap(spark, [f"{tmp_path}/clean_raw"], [f"{tmp_path}/clean"])
    for source_path in (f"file:{tmp_path}/clean/", f"{tmp_path}/clean/part"):
        with pytest.raises(ValueError, match="input"):
            check_no_path_overlap(spark, [source_path], [f"{tmp_path}/clean"])


def test_upserts_replace_by_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), max_pending=2)
    rng = random.Random(1)
    expected = [(None, -1), (0, -1), (0, -2)]
    table.replace(make_dataframe(spark, expected, "key INT, `a.b` INT"))
    for batch_id in range(5):
        rows = [(rng.randrange(6), batch_id) for _ in range(4)]
        table.upsert(
            make_dataframe(spark, rows, "key INT, `a.b` INT"), "key", batch_id=batch_id
        )
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert to_multiset(read_table(spark, str(tmp_path))) == Counter(expected)
        assert table.has_batch(batch_id) and not table.has_batch(batch_id + 1)


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, "id")
    assert table.read().count() == 3
    table.upsert(spark.range(9), "id")
    assert table.read().count() == 9


def test_read_avoids_table_shuffle_after_small_or_large_upsert(spark, tmp_path):
    def make_batch(start: int, end: int, step: int):
        return spark.range(start, end).select(
            "id", xxhash64("id"), lit(step).alias("step")
        )

    table = UpsertTable(spark, str(tmp_path))
    for step, (start, end) in enumerate([(0, 50_000), (0, 20), (10, 40)]):
        table.upsert(make_batch(start, end, step), "id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_executed_plan(table.read())
    assert to_multiset(table.read().select("step")) == {
        (0,): 49_960,
        (1,): 10,
        (2,): 30,
    }
    table.upsert(make_batch(20, 30_000, 3), "id")
    assert "Exchange" not in get_executed_plan(table.read())
    assert to_multiset(table.read().select("step")) == {
        (0,): 20_000,
        (1,): 10,
        (2,): 10,
        (3,): 29_980,
    }


def test_finds_latest_version_without_directory_listing(spark, tmp_path, monkeypatch):
    versions = Versions(spark, str(tmp_path))
    for version_number in range(1, 5002):
        Path(versions.path(version_number)).mkdir()
    versions.commit(5000, {})
    with monkeypatch.context() as patch:
        patch.delattr(files, "children")
        assert (versions.latest().number, versions.unused_number()) == (5000, 5002)
    (tmp_path / "_recent.json").write_text("{")
    assert versions.latest().number == 5000


def test_retention_keeps_recent_versions_and_those_from_other_writers(spark, tmp_path):
    UpsertTable(spark, str(tmp_path)).replace(spark.range(1))
    table = UpsertTable(spark, str(tmp_path), retain=2)
    for n_rows in range(2, 6):
        table.replace(spark.range(n_rows))
    assert sorted(int(path.name[-8:]) for path in tmp_path.glob("version-*")) == [
        1,
        4,
        5,
    ]


def test_temp_folder_uses_checkpoint_dir_and_cleanup_preserves_siblings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: str(tmp_path))
    sibling_dir = Path(
        scratch.create_temp_folder(spark, "neighbour").removeprefix("file:")
    )
    with scratch.temporary_folder(spark, "work") as temp_dir:
        assert scratch.materialize(spark.range(4), temp_dir).count() == 4
    assert temp_dir.startswith(
        spark.conf.get(
            scratch.CHECKPOINT_DIR_KEY, spark.sparkContext.getCheckpointDir()
        )
    )
    assert sibling_dir.exists() and not Path(temp_dir.removeprefix("file:")).exists()


def test_scope_cleans_up_data_materialized_in_any_thread(spark):
    with scratch.scope(spark, "batch"):
        [materialized_df] = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(4))]
        )
        assert materialized_df.count() == 4
    assert not files.exists(spark, materialized_df.inputFiles()[0])


def test_temp_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_temp_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "work"
        )
