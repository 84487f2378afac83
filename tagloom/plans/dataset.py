"""Access to the tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagloom import schema
from tagloom.jobs.prepare import Delivery
from tagloom.learning.classifier import TextModel
from tagloom.operators.answers import deduplicate_requests
from tagloom.operators.features import TextFeaturizer
from tagloom.sources import files, scratch
from tagloom.sources.models import load_model, read_lexicon
from tagloom.sources.tables import read_table, read_texts

_SCHEMAS = {
    "messages": schema.MESSAGES_SCHEMA,
    "message_categories": schema.CATEGORIES_SCHEMA,
    "incoming": schema.REQUESTS_SCHEMA,
    "reviews": schema.REVIEWS_SCHEMA,
    "review_log": schema.REVIEW_LOG_SCHEMA,
    "annotations": schema.ANNOTATIONS_SCHEMA,
    "coefficients": schema.COEFFICIENTS_SCHEMA,
    "documents": schema.DOCUMENTS_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory with a raw input batch, the stored wide table, requests, reviews and a model."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the Parquet path for a table."""
        return files.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        return read_table(self.spark, self.path(name), _SCHEMAS.get(name))

    def texts(self, name: str = "stored_messages") -> DataFrame:
        """Read a table, partitioned for text processing."""
        return read_texts(self.spark, self.path(name), _SCHEMAS.get(name))

    def raw_tables(self) -> tuple[DataFrame, DataFrame]:
        """Read the raw messages and their packed label strings."""
        return self.table("messages"), self.table("message_categories")

    def delivery(self) -> Delivery:
        """Return the raw tables as an ``Delivery`` with the standard labels."""
        paths = self.path("messages"), self.path("message_categories")
        return Delivery(*paths, format="parquet", labels=schema.LABELS)

    def requests(self, *extra_cols: str) -> DataFrame:
        """Return deduplicated requests with ``id``, ``message`` and any ``extra_cols``."""
        return deduplicate_requests(self.table("incoming"), *extra_cols)

    def featurizer(self, ngram_max: int = 2) -> TextFeaturizer:
        """Build the default text featurizer with this dataset's lexicon."""
        return TextFeaturizer(
            read_lexicon(self.spark, self.folder), ngram_max=ngram_max
        )

    def model(self) -> TextModel:
        """Load the model from the data directory."""
        return load_model(self.spark, self.folder)

    def output(self, name: str) -> str:
        """Return a new temporary path in scratch space for query output."""
        return files.join(scratch.create_temp_folder(self.spark, name), name)
