"""End-to-end tests for the command-line interface."""

import shutil

import pytest

from tagloom.cli import main
from tagloom.sources.models import load_model
from tagloom.sources.tables import read_table
from tests.support import to_multiset


def run(command_line: str) -> None:
    main(command_line.split())


@pytest.mark.parametrize(
    "line", ["", "prepare only two", "train one", "query folder unknown"]
)
def test_invalid_arguments_print_usage(capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tagloom")


def test_missing_model_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(f"ask {tmp_path} water")
    assert exc_info.value.code == 1
    assert "no complete model" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["train", "fit", "learning-curve"])
def test_lexicon_is_required_by_default(spark, small_data, tmp_path, capsys, command):
    with pytest.raises(SystemExit):
        run(f"{command} {small_data}/stored_messages.parquet {tmp_path}/out")
    assert "needs a lexicon" in capsys.readouterr().err


def test_prepare_and_fit_support_arbitrary_schemas_and_catalog_tables(
    spark, small_data, tmp_path
):
    # The input is synthetic, and its last message is intentionally malformed.
    messages = [f"x,{text},{n},{n}" for n, text in enumerate("abab")]
    labels = [f"p-{n % 2};q-0;r-1;s-2;t-0,y,{n}" for n in range(4)]
    (tmp_path / "m.csv").write_text(
        "\n".join(["flags,message,actual,id", *messages, "1,2,3,x"])
    )
    (tmp_path / "c.csv").write_text(
        "\n".join(["categories,flags,id", *labels, "p-1,y,0"])
    )
    spark.sql(f"CREATE SCHEMA deliveries LOCATION '{tmp_path}/tables'")
    for _ in range(2):
        run(f"prepare {tmp_path}/m.csv {tmp_path}/c.csv table:deliveries.clean")
    clean_df = spark.table("deliveries.clean")
    assert clean_df.columns == [
        "id",
        "message",
        "actual",
        "flags",
        "flags_labels",
        *"pqrst",
    ]
    assert sorted(clean_df.collect())[1] == (1, "b", "1", "x", "y", 1, 0, 1, 1, 0)
    assert spark.table("deliveries.clean_quarantine").first().reason == "item_count"
    assert spark.table("deliveries.clean_quarantine_records").first()[:2] == (
        "bad_id",
        "1,2,3,x",
    )

    spark.sql("DROP TABLE deliveries.clean")
    run(f"fit table:deliveries.clean {tmp_path}/model --lexicon {small_data}")
    report = read_table(spark, f"{tmp_path}/model_report").orderBy("label_no").collect()
    assert [(row.label, row.n_set, row.passes > 0) for row in report] == [
        ("p", 2, True),
        *zip("qrst", (0, 4, 4, 0), [False] * 4),
    ]
    assert {(row.n_rows, row.n_buckets, row.converged) for row in report} == {
        (4, 2, True)
    }


def test_ask_classifies_single_message(spark, small_data, capsys):
    main(["ask", small_data, "We need drinking water and bottles, please help"])
    rows = [
        line.split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    ]
    predictions = {
        label.strip(): prediction.strip() for label, _, prediction in rows[1:]
    }
    assert len(predictions) == 36
    assert (predictions["Drinking Water"], predictions["Phone 2G"]) == ("1", "0")


def test_pipeline_stages_read_upstream_outputs(spark, small_data, tmp_path):
    raw_paths = f"{small_data}/messages.parquet {small_data}/message_categories.parquet"
    requests_path = f"{small_data}/incoming.parquet"
    max_iter_arg = "--max-iter 2"
    run(
        f"run-all {raw_paths} {requests_path} {tmp_path} --format parquet --lexicon {small_data} {max_iter_arg}"
    )
    predictions = to_multiset(read_table(spark, f"{tmp_path}/answers"))
    run(f"run-all gone gone {requests_path} {tmp_path} --first-stage classify")
    assert to_multiset(read_table(spark, f"{tmp_path}/answers")) == predictions

    merged_path = f"{tmp_path}/merged"
    run(
        f"merge {raw_paths} {small_data}/stored_messages.parquet {merged_path} --format parquet"
    )
    run(f"profile {merged_path} {tmp_path}/profile --top 4")
    assert read_table(spark, f"{tmp_path}/profile/top_labels").count() == 4
    grid_args = "--c 3 --penalty l2 --ngram-max 1 --folds 2"
    run(f"train {merged_path} {tmp_path}/tuned --no-lexicon {grid_args} {max_iter_arg}")
    assert read_table(spark, f"{tmp_path}/tuned_report").count() > 120
    assert load_model(spark, f"{tmp_path}/tuned").search_results.count() == 16
    run(f"evaluate {tmp_path}/tuned {tmp_path}/clean {tmp_path}/report")
    assert not read_table(spark, f"{tmp_path}/report").isEmpty()


def test_stream_processes_backlog_and_terminates(spark, small_data, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("first", "again"):
        shutil.copyfile(
            f"{small_data}/incoming.parquet", tmp_path / "in" / f"{name}.parquet"
        )
    run(
        f"stream-answers {small_data} {tmp_path}/in {tmp_path}/streamed --files-per-batch 1"
    )
    run(f"query {small_data} classify_job --output {tmp_path}/batch")
    streamed_df, batch_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("streamed", "batch")
    )
    assert to_multiset(streamed_df.select("id", "flags")) == to_multiset(
        batch_df.select("id", "flags")
    )
