"""Table schemas and the standard label list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Standard labels, in the order used by packed label strings and flag arrays.
LABELS = tuple("""
    relevant aid_request aid_offer supplies drinking_water meals non_food_items bedding fuel
    cash_aid health injuries medicine outbreak sanitation people trapped lost_relatives evacuees
    sea_ice damage roads power_grid phone_2g housing schools farmland hazard flooding high_winds
    wildfire tremor landslide heatwave ashfall eyewitness
    """.split())
N_LABELS = len(LABELS)

MESSAGE_COLUMNS = ("id", "message", "original", "genre")
# Column metadata that distinguishes label columns from passthrough columns in a prepared table.
LABEL_METADATA = {"role": "label"}

MESSAGES_SCHEMA = "id BIGINT, message STRING, original STRING, genre STRING"
CATEGORIES_SCHEMA = "id BIGINT, categories STRING"
CSV_RECORDS_SCHEMA = "record_id BIGINT, raw_text STRING"
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
TEXTS_SCHEMA = "id BIGINT, message STRING"
REQUESTS_SCHEMA = "id BIGINT, message STRING, sender_id BIGINT, sent_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
REVIEWS_SCHEMA = "id BIGINT, actual ARRAY<INT>, predicted ARRAY<INT>"
REVIEW_LOG_SCHEMA = (
    "review_id BIGINT, id BIGINT, actual ARRAY<INT>, reviewed_at TIMESTAMP_NTZ"
)
ANNOTATIONS_SCHEMA = (
    "id BIGINT, annotator_id BIGINT, labelled_at TIMESTAMP_NTZ, categories STRING"
)
NOUNS_SCHEMA = "lemma STRING"
NOUN_EXCEPTIONS_SCHEMA = "form STRING, lemma STRING, entry_no INT"
COEFFICIENTS_SCHEMA = "category STRING, bucket_no INT, weight DOUBLE"
INTERCEPTS_SCHEMA = "category STRING, label_no INT, intercept DOUBLE"


class InputError(ValueError):
    """Raised when an input does not match the format a job requires."""


def quoted(name: str) -> str:
    """Quote a column name. Label names come from data and may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def build_wide_schema(labels: Sequence[str]) -> str:
    """Build a wide table's DDL schema: the message columns, then one 0/1 column per label."""
    return ", ".join([MESSAGES_SCHEMA, *(f"{quoted(label)} INT" for label in labels)])


def get_tagged_label_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns tagged with ``LABEL_METADATA``."""
    return [
        field.name
        for field in df.schema
        if LABEL_METADATA.items() <= field.metadata.items()
    ]


def get_label_columns(df: DataFrame) -> list[str]:
    """Return a wide table's tagged label columns, falling back to all after the first four."""
    return get_tagged_label_columns(df) or df.columns[len(MESSAGE_COLUMNS) :]


def check_required_columns(
    columns: Sequence[str], required: Sequence[str], source: str
) -> None:
    """Raise ``InputError`` if any required column is missing."""
    if missing := [name for name in required if name not in columns]:
        raise InputError(
            f"{source} lacks the columns {missing}; it has {list(columns)}"
        )


def conform_to_schema(
    df: DataFrame, schema: str, source: str, keep_others: bool = False
) -> DataFrame:
    """Select and cast the schema's columns, appending any extra columns if ``keep_others`` is set.

    Missing columns raise ``InputError``. Reading Parquet with a declared schema would silently
    fill them with nulls.
    """
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    check_required_columns(df.columns, expected_schema.names, source)
    expected_types = {
        field.name: field.dataType.simpleString() for field in expected_schema
    }
    if list(expected_types.items()) == df.dtypes:
        return df
    select_exprs = [
        (
            quoted(name)
            if actual_types[name] == dtype
            else f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
        )
        for name, dtype in expected_types.items()
    ]
    extra_columns = [
        quoted(name)
        for name in actual_types
        if keep_others and name not in expected_types
    ]
    return df.selectExpr(*select_exprs, *extra_columns)
