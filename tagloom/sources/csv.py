"""CSV ingestion from files or from a DataFrame of unparsed records.

The dialect is RFC 4180: fields containing a comma, quote or line break are enclosed in quotes,
embedded quotes are doubled, and backslashes and spaces are literal.

Spark's built-in reader parses each multiline CSV file in a single task. This module reads lines
in parallel instead. Each task guesses whether its split starts inside a quoted field, assembles
lines into records and emits a split summary. The summaries determine the actual starting quote
states, and splits with a wrong guess are reparsed. Only records spanning splits are shuffled.
"""

import csv
from collections.abc import Sequence
from functools import partial
from itertools import compress, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tagloom.functions.missing import null_if_missing
from tagloom.kernels.lines import ends_inside, join_lines, sum_up_splits
from tagloom.schema import MESSAGE_COLUMNS, InputError, check_required_columns, quoted
from tagloom.session import overridden
from tagloom.sources.scratch import materialize

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_RECORDS_SCHEMA = (
    "file BIGINT, split BIGINT, kind STRING, raw_text STRING, "
    "summary STRUCT<file BIGINT, split BIGINT, opens BOOLEAN, stays BOOLEAN, assumed BOOLEAN>"
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
# Only a leading quote opens a quoted field, so a stray quote cannot corrupt other records.
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)


class CsvTable(NamedTuple):
    """Valid CSV ``rows``, plus the status and raw text of malformed records in ``unreadable``."""

    rows: DataFrame
    unreadable: DataFrame


def _parse_id(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def _unquote_field(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _add_values_and_status(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``raw_text`` into a ``_values`` array and add a validation ``status``."""
    raw, values = F.col("raw_text"), F.col("_values")
    fields = regexp_extract_all(concat(lit(","), raw), lit(f",({_FIELD_PATTERN})"), 1)
    raw_id = get(values, columns.index("id"))
    status = (
        when(~raw.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "bad_quoting")
        .when(size(values) > len(columns), "too_many_fields")
        .when(raw_id.isNotNull() & _parse_id(raw_id).isNull(), "bad_id")
        .otherwise("ok")
    )
    # Use two transforms: in a single lambda, Spark would repeat the unquoting for each reference.
    unquoted = transform(fields, _unquote_field)
    parsed_df = records.withColumn("_values", transform(unquoted, null_if_missing))
    return parsed_df.withColumn("status", status)


def _build_typed_columns(columns: Sequence[str]) -> list[Column]:
    values = when(F.col("status") == "ok", F.col("_values"))
    fields = {name: get(values, index) for index, name in enumerate(columns)}
    return [
        (_parse_id(col) if name == "id" else col).alias(name)
        for name, col in fields.items()
    ]


def parse_records(
    records: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS
) -> DataFrame:
    """Parse each CSV record in ``raw_text``, adding a ``status`` and the typed ``columns``.

    Empty records and repeated headers are dropped. The status is ``bad_quoting``,
    ``too_many_fields``, ``bad_id`` or ``ok``, and only ``ok`` rows have values. Records are
    validated against the dialect because Spark's built-in parser silently repairs stray quotes.
    """
    data_df = records.filter(~F.col("raw_text").isin("", ",".join(columns)))
    return _add_values_and_status(data_df, columns).select(
        *records.columns, "status", *_build_typed_columns(columns)
    )


def _has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field.

    The regex runs only if the last quote could open a field or is the second of a pair.
    """
    tail = substring_index(line, '"', -2)
    may_be_unclosed = tail.startswith('"') | tail.contains(',"')
    return may_be_unclosed & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    line = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        expr("_metadata.file_block_length < _metadata.file_size").alias("is_split"),
        line,
        (line.contains('"') & _has_unclosed_quote(line)).alias("opens"),
        (~line.contains('"') | _has_unclosed_quote(concat(lit('"'), line))).alias(
            "stays"
        ),
    )


def _find_splits_starting_in_quotes(summaries: Sequence[Row]) -> set[tuple[int, int]]:
    """Return the splits that start inside a quoted field, given one summary per split."""
    quoted_splits = set()
    for file, file_summaries in groupby(
        sorted(summaries), lambda summary: summary.file
    ):
        _, splits, opens_quote, stays_quoted, _ = zip(*file_summaries)
        end_states = ends_inside(opens_quote, stays_quoted, False)
        quoted_splits.update(
            (file, split) for split in compress(splits[1:], end_states)
        )
    return quoted_splits


def _merge_cross_split_records(fragments: DataFrame) -> DataFrame:
    """Reassemble records that span split boundaries."""
    is_start = F.col("kind") == "start"
    record_no = count_if(is_start).over(
        Window.partitionBy("file").orderBy("split", is_start)
    )
    ordered_texts = sort_array(collect_list(struct("split", "raw_text")))["raw_text"]
    return (
        fragments.withColumn("record_no", record_no)
        .groupBy("file", "record_no")
        .agg(
            F.min("split").alias("split"),
            array_join(ordered_texts, "\n").alias("raw_text"),
        )
        .select("file", "split", lit("whole").alias("kind"), "raw_text")
    )


def _parse_fields(records: DataFrame, header: str, columns: Sequence[str]) -> DataFrame:
    """Parse records into one positionally named column per field, to allow column pruning.

    ``raw_text`` is set to null for complete, valid records.
    """
    raw = F.col("raw_text")
    is_fragment = F.col("kind").isin("start", "rest")
    without_cr = when(raw.endswith("\r") & ~is_fragment, left(raw, length(raw) - 1))
    data_df = records.withColumn("raw_text", without_cr.otherwise(raw))
    data_df = data_df.filter(is_fragment | ~raw.isin("", header))
    is_valid = (F.col("kind") == "whole") & (F.col("status") == "ok")
    fields = (
        field.alias(f"_{index}")
        for index, field in enumerate(_build_typed_columns(columns))
    )
    return _add_values_and_status(data_df, columns).select(
        "file",
        "split",
        "kind",
        when(~is_valid, raw).alias("raw_text"),
        "status",
        *fields,
    )


def _parse_splits(
    lines: DataFrame, header: str, columns: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return every split's materialized records and whether all are known to be ``whole``."""
    summary_obs = Observation()
    kind_obs = Observation()
    records = lines.mapInArrow(join_lines, _RECORDS_SCHEMA)
    parsed_df = _parse_fields(
        records.observe(summary_obs, collect_set("summary").alias("all")),
        header,
        columns,
    )
    materialized_df = materialize(
        parsed_df.observe(kind_obs, count_if(F.col("kind") != "whole").alias("other"))
    )
    summaries = summary_obs.get["all"]
    quoted_splits = _find_splits_starting_in_quotes(summaries)
    misparsed_splits = quoted_splits ^ {
        (summary.file, summary.split) for summary in summaries if summary.assumed
    }
    if not misparsed_splits:
        return materialized_df, not kind_obs.get["other"]
    # A separate file predicate lets Spark prune the unaffected files.
    files, splits = map(set, zip(*misparsed_splits))
    needs_reparse = F.col("file").isin(files) & F.col("split").isin(splits)
    records = lines.filter(needs_reparse).mapInArrow(
        partial(join_lines, begin_inside=quoted_splits), _RECORDS_SCHEMA
    )
    return (
        materialized_df.filter(~needs_reparse).union(
            materialize(_parse_fields(records, header, columns))
        ),
        False,
    )


def scan_csv(
    spark: SparkSession, path: str, required: Sequence[str] = ("id",)
) -> CsvTable:
    """Parse CSV files with headers and materialize the result in scratch storage.

    Column names come from the header, which must include the ``required`` columns and match across
    files. ``id`` is a bigint and all other columns are strings. Missing-value markers and absent
    trailing fields become null.
    """
    lines = _read_lines(spark, path)
    header = "".join(lines.select("value").first() or "").removesuffix("\r")
    columns = next(csv.reader([header]), [])
    columns = [name or f"unnamed_{index}" for index, name in enumerate(columns)]
    check_required_columns(columns, required, path)
    if len({name.lower() for name in columns}) < len(columns):
        raise InputError(f"{path} has a column twice: {header}")
    # Pin this setting so a reparse sees the same splits even if the executor count changes.
    min_partitions = spark.conf.get(
        _MIN_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
    )
    with overridden(spark, {_MIN_PARTITIONS_KEY: min_partitions}):
        parsed_df, all_complete = _parse_splits(lines, header, columns)
    complete_df, remaining_df = (
        parsed_df.filter(f"kind {op} 'whole'") for op in ("=", "!=")
    )
    headers_first_df = remaining_df.orderBy("kind").select(
        "kind", left("raw_text", lit(1000))
    )
    if not all_complete and (first_row := headers_first_df.first()):
        if first_row.kind == "header":
            raise InputError(f"{path} has two headers: {header} and {first_row[1]}")
        complete_df = complete_df.union(
            materialize(
                _parse_fields(_merge_cross_split_records(remaining_df), header, columns)
            )
        )
    is_valid = F.col("status") == "ok"
    malformed_df = complete_df.filter(~is_valid).select("status", "raw_text")
    fields = (F.col(f"_{index}").alias(name) for index, name in enumerate(columns))
    return CsvTable(complete_df.filter(is_valid).select(*fields), malformed_df)


def raise_on_malformed_records(table: CsvTable, path: str) -> None:
    """Raise ``InputError`` with a sample record if any records are malformed."""
    error_messages = {
        "bad_id": "id is not an integer",
        "bad_quoting": "the record is wrongly quoted",
        "too_many_fields": "the record does not fit the header",
    }
    if bad_record := table.unreadable.select(
        "status", left("raw_text", lit(1000))
    ).first():
        raise InputError(
            f"{path}: {error_messages[bad_record.status]}: {bad_record[1]}"
        )


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the given columns with ``scan_csv``, failing on any malformed record."""
    table = scan_csv(spark, path, columns)
    raise_on_malformed_records(table, path)
    return table.rows.select(*map(quoted, columns))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new folder, in the dialect ``read_csv`` expects."""
    rows.write.options(**_CSV_OPTIONS, quoteAll=True).csv(path)
