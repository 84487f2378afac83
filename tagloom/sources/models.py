"""Saving and loading text models.

A saved model is self-contained: Parquet tables for its weights, labels, lexicon and search results,
and a manifest with its settings and per-label fit status. Every save creates a new version, so
readers never see a partially written model and a running stream can switch to the new one.
"""

from dataclasses import asdict
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom import schema
from tagloom.functions.text import PatternTokenizer, Tokenizer
from tagloom.learning.classifier import TextModel
from tagloom.learning.linear_model import FitRecord, LinearModel
from tagloom.learning.settings import SvmSettings
from tagloom.operators.features import TextFeaturizer
from tagloom.operators.lemmas import Lexicon
from tagloom.session import run_concurrently
from tagloom.sources import files
from tagloom.sources.versions import Version, Versions

_EXTERNAL_MODEL_SCHEMAS = {
    "coefficients": schema.COEFFICIENTS_SCHEMA,
    "intercepts": schema.INTERCEPTS_SCHEMA,
    "nouns": schema.NOUNS_SCHEMA,
    "noun_exceptions": schema.NOUN_EXCEPTIONS_SCHEMA,
}


class ModelError(Exception):
    """Raised when a model is missing, incomplete or unusable as saved."""


def _table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def _read_external_tables(
    spark: SparkSession, folder: str, *names: str
) -> list[DataFrame]:
    """Read externally produced tables, validating each against its expected schema."""

    def read_table(name: str) -> DataFrame:
        path = _table_path(folder, name)
        return schema.conform_to_schema(
            spark.read.parquet(path), _EXTERNAL_MODEL_SCHEMAS[name], path
        )

    try:
        return run_concurrently(spark, [partial(read_table, name) for name in names])
    except (schema.InputError, AnalysisException) as error:
        raise ModelError(f"the tables at {folder} are incomplete: {error}") from error


def read_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon in ``nouns.parquet`` and ``noun_exceptions.parquet`` of a folder."""
    return Lexicon(*_read_external_tables(spark, folder, "nouns", "noun_exceptions"))


def save_model(
    model: TextModel, location: str | Versions, origin: dict | None = None
) -> int:
    """Save the model as the latest version at a location and return the version number.

    ``origin`` is optional provenance metadata to store in the manifest.
    """
    featurizer = model.featurizer
    spark = model.linear.coefficients.sparkSession
    tables = {
        "coefficients": model.linear.coefficients,
        "intercepts": model.linear.label_table(),
    }
    if featurizer.lexicon is not None:
        tables["nouns"] = featurizer.lexicon.nouns
        tables["noun_exceptions"] = featurizer.lexicon.exceptions
    if model.search_results is not None:
        tables["search_results"] = model.search_results
    versions = Versions(spark, location) if isinstance(location, str) else location
    version = versions.unused_number()

    def write_table(name: str, df: DataFrame) -> dict:
        path = _table_path(versions.path(version), name)
        df.write.parquet(path)
        return {"schema": df.schema.jsonValue(), "bytes": files.size(spark, path)}

    table_metadata = run_concurrently(
        spark, [partial(write_table, name, df) for name, df in tables.items()]
    )
    tokenizer = featurizer.tokenizer
    manifest = {
        "tables": dict(zip(tables, table_metadata)),
        "token_pattern": (
            tokenizer.pattern if isinstance(tokenizer, PatternTokenizer) else None
        ),
        "features": {
            "ngram_max": featurizer.ngram_max,
            "width": featurizer.width,
            "text_column": featurizer.text_column,
        },
        "settings": model.settings and asdict(model.settings),
        "fit": model.linear.record and asdict(model.linear.record),
        "curves": model.curves,
        "origin": origin or {},
    }
    versions.commit(version, manifest)
    return version


def load_model(
    spark: SparkSession, location: str, tokenizer: Tokenizer | None = None
) -> TextModel:
    """Load the latest model saved at a location.

    Also accepts an external model: a folder of unversioned ``coefficients``, ``intercepts``,
    ``nouns`` and ``noun_exceptions`` tables, which is loaded with the default feature settings.
    ``tokenizer`` is required only if the model was not fitted with a ``PatternTokenizer``.
    """
    version = Versions(spark, location).latest()
    return (
        load_version(spark, version, tokenizer)
        if version
        else _load_external_model(spark, location)
    )


def load_version(
    spark: SparkSession, version: Version, tokenizer: Tokenizer | None = None
) -> TextModel:
    """Load a model version, checking that each table exists and matches its recorded size."""
    manifest, tables = version.manifest, {}
    for name, metadata in manifest["tables"].items():
        path = _table_path(version.path, name)
        if (
            not files.exists(spark, path)
            or files.size(spark, path) != metadata["bytes"]
        ):
            raise ModelError(
                f"the model at {version.path} is incomplete: {name} is not as saved"
            )
        tables[name] = spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(path)
    if manifest["token_pattern"] is not None:
        tokenizer = PatternTokenizer(manifest["token_pattern"])
    elif tokenizer is None:
        raise ModelError(
            f"the model at {version.path} needs the tokenizer it was fitted with"
        )
    lexicon = (
        Lexicon(tables["nouns"], tables["noun_exceptions"])
        if "nouns" in tables
        else None
    )
    fit_record = FitRecord(**manifest["fit"]) if manifest.get("fit") else None
    return TextModel(
        TextFeaturizer(lexicon, tokenizer=tokenizer, **manifest["features"]),
        LinearModel.from_tables(
            tables["coefficients"], tables["intercepts"], fit_record
        ),
        manifest["settings"] and SvmSettings(**manifest["settings"]),
        tables.get("search_results"),
        manifest.get("curves"),
    )


def _load_external_model(spark: SparkSession, folder: str) -> TextModel:
    missing = [
        name
        for name in _EXTERNAL_MODEL_SCHEMAS
        if not files.exists(spark, _table_path(folder, name))
    ]
    if len(missing) == len(_EXTERNAL_MODEL_SCHEMAS):
        raise ModelError(f"there is no complete model at {folder}")
    if missing:
        raise ModelError(
            f"the model at {folder} is incomplete: it lacks {', '.join(missing)}"
        )
    coefficients, intercepts, *lexicon_tables = _read_external_tables(
        spark, folder, *_EXTERNAL_MODEL_SCHEMAS
    )
    linear_model = LinearModel.from_tables(coefficients, intercepts)
    return TextModel(TextFeaturizer(Lexicon(*lexicon_tables)), linear_model)
