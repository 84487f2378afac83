"""Tests for the prepare, upsert and profile jobs on a small batch with known results."""

from dataclasses import replace

import pytest

from tagloom.jobs.prepare import Delivery, EmptyBatchError, upsert_batch, prepare_batch
from tagloom.jobs.profile import export_by_label, profile_table
from tagloom.operators.prepare import resolve_label_column_names
from tagloom.schema import MESSAGE_COLUMNS, InputError, build_wide_schema
from tagloom.session import overridden
from tagloom.sources.tables import read_table, write_table
from tests.awkward import pack_labels
from tests.support import to_multiset, make_dataframe

CATEGORY_NAMES = ["related", "never_set", "non-food.items", "water"]
# The messages are synthetic test data.
MESSAGE_ROWS = [
    (1, '"Need water, food"'),
    (2, "Send help right now"),
    (2, "Send help right now"),
    (3, "?!"),
    *(
        (message_id, " ".join("w" * length))
        for message_id, length in ((4, 10), (5, 11), (6, 50), (7, 51))
    ),
    (8, "No labels"),
]
CATEGORY_VALUES = "1:1011 2:2010 2:1010 2:1x10 3:1000 4:1001 4:1011 5:1000 6:0000 7:1010 9:1000".split()


@pytest.fixture
def delivery(tmp_path) -> Delivery:
    message_lines = [
        "id,message,original,genre",
        *(f"{message_id},{text},NA,news" for message_id, text in MESSAGE_ROWS),
    ]
    category_lines = [
        "id,categories",
        *(
            f"{row[0]},{pack_labels(row[2:], CATEGORY_NAMES)}"
            for row in CATEGORY_VALUES
        ),
    ]
    (tmp_path / "messages.csv").write_text("\n".join(message_lines))
    (tmp_path / "categories.csv").write_text("\n".join(category_lines))
    return Delivery(
        f"{tmp_path}/messages.csv", f"{tmp_path}/categories.csv", n_labels=4
    )


def test_prepare_and_profile(spark, delivery, tmp_path):
    clean_df = prepare_batch(spark, delivery, f"{tmp_path}/clean")
    assert clean_df.columns == [*MESSAGE_COLUMNS, *CATEGORY_NAMES]
    assert sorted(row.id for row in clean_df.collect()) == [1, 2, 3, 4, 4, 5, 6, 7]
    [quarantined] = read_table(spark, f"{tmp_path}/clean_quarantine").collect()
    assert (
        quarantined.id,
        quarantined.reason,
        quarantined.first_bad,
        quarantined.copies,
    ) == (2, "bad_value", 1, 2)

    tables = profile_table(spark, f"{tmp_path}/clean", f"{tmp_path}/profile", top=3)
    top_labels, length_histogram, label_mix = (
        df.orderBy("position").collect() for df in tables.values()
    )
    assert [tuple(row) for row in top_labels] == [
        (1, "related", 7),
        (2, CATEGORY_NAMES[2], 4),
        (3, "water", 3),
    ]
    assert [row["count"] for row in length_histogram] == [4, 1, 0, 0, 1, 1]
    assert [row.percentage for row in label_mix[:6]] == [None] * 6
    assert [row.percentage for row in label_mix[12:18]] == [
        16.67,
        0,
        0,
        0,
        16.67,
        66.67,
    ]


def test_rerun_overwrites_table_and_failed_run_preserves_it(spark, delivery, tmp_path):
    target_path = f"{tmp_path}/clean"
    initial_rows = to_multiset(prepare_batch(spark, delivery, target_path))
    assert to_multiset(prepare_batch(spark, delivery, target_path)) == initial_rows
    with pytest.raises(EmptyBatchError):
        prepare_batch(spark, replace(delivery, n_labels=5), target_path)
    with open(delivery.messages, "a") as file:
        file.write("\nten,text,,news")
    with pytest.raises(Exception, match="not an integer"):
        prepare_batch(spark, replace(delivery, strict=True), target_path)
    with pytest.raises(InputError, match="lacks"):
        prepare_batch(
            spark, Delivery(delivery.categories, delivery.messages), target_path
        )
    assert to_multiset(read_table(spark, target_path)) == initial_rows
    assert to_multiset(prepare_batch(spark, delivery, target_path)) == initial_rows
    assert (
        read_table(spark, f"{target_path}_quarantine_records").first().raw_text
        == "ten,text,,news"
    )


def test_upsert_replaces_by_id_and_is_idempotent(spark, delivery, tmp_path):
    stored_path = f"{tmp_path}/stored"
    target_path = f"{tmp_path}/merged"
    existing_rows = [
        (message_id, "old", None, None, flag, 0, 0, 0)
        for message_id in (4, 8, 9)
        for flag in (0, 1)
    ]
    write_table(
        make_dataframe(spark, existing_rows, build_wide_schema(CATEGORY_NAMES)),
        stored_path,
    )
    merged_rows = to_multiset(upsert_batch(spark, delivery, stored_path, target_path))
    assert sorted(row[0] for row in merged_rows if row[1] == "old") == [8, 8, 9, 9]
    assert merged_rows.total() == 12
    assert (
        to_multiset(upsert_batch(spark, delivery, stored_path, target_path))
        == merged_rows
    )
    with pytest.raises(ValueError, match="columns"):
        upsert_batch(
            spark,
            replace(delivery, labels=CATEGORY_NAMES[::-1]),
            stored_path,
            target_path,
        )
    assert to_multiset(read_table(spark, target_path)) == merged_rows
    assert set(to_multiset(read_table(spark, stored_path))) == set(existing_rows)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_export_overwrites_all_existing_partitions(spark, tmp_path, mode):
    stored_path = f"{tmp_path}/stored"
    target_path = tmp_path / "by_label"
    for flags, expected_partitions in (
        ((1, 1), ["category=a", "category=b"]),
        ((0, 1), ["category=b"]),
    ):
        write_table(
            make_dataframe(
                spark, [(1, "text", None, None, *flags)], build_wide_schema("ab")
            ),
            stored_path,
        )
        with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
            export_by_label(spark, stored_path, str(target_path))
        assert (
            sorted(path.name for path in target_path.glob("category=*"))
            == expected_partitions
        )
    assert to_multiset(spark.read.parquet(f"{target_path}/category=b")) == {
        (1, "text", None): 1
    }


def test_renames_empty_and_conflicting_label_names():
    labels = ["a", "A", "", "Genre", "a_1"]
    assert resolve_label_column_names(labels) == [
        "a",
        "A_1",
        "label_2",
        "Genre_3",
        "a_1_4",
    ]
