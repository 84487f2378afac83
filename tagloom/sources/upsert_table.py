"""A Parquet table that supports upserts by key without a full rewrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, regexp_extract
from pyspark.sql.types import StructType

from tagloom.operators.skew import salted_join
from tagloom.sources import files
from tagloom.sources.versions import Versions

MAX_PENDING_CHANGES = 16
MAX_PENDING_ROWS = 2_000_000
MAX_PENDING_SHARE = 0.25


def _broadcast_join(rows: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(broadcast(few), key, how)


class UpsertTable:
    """A merge-on-read table made up of a snapshot and the deltas written since.

    A small upsert writes only its own rows, and readers broadcast its keys to filter the snapshot.
    Once pending deltas exceed ``max_pending`` writes, ``MAX_PENDING_ROWS`` rows or a quarter of
    the snapshot's bytes, they are compacted into a new snapshot. Reads never shuffle the snapshot.

    For idempotent streaming writes, check ``has_batch`` first and pass the batch id with every
    write, so a batch replayed after a restart is applied once. For ``retain``, see ``Versions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_pending: int = MAX_PENDING_CHANGES,
        retain: int | None = None,
    ):
        self._spark = spark
        self._versions = Versions(spark, path, retain)
        self._max_pending = max_pending

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit was written by this streaming batch."""
        latest = self._versions.latest()
        return latest is not None and latest.manifest["batch_id"] == batch_id

    def read(self) -> DataFrame:
        """Return the current rows, with pending deltas applied."""
        latest = self._versions.latest()
        if latest is None:
            raise FileNotFoundError(
                f"no table has been written to {self._versions.location}"
            )
        return self._merged(latest.manifest, _broadcast_join)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        version = self._write(rows)
        manifest = {
            "schema": rows.schema.jsonValue(),
            "snapshot": version,
            "changes": [],
        }
        self._versions.commit(version, {**manifest, "key": None, "batch_id": batch_id})

    def upsert(self, rows: DataFrame, key: str, batch_id: int | None = None) -> None:
        """Insert ``rows``, replacing all existing rows with a matching non-null ``key``."""
        latest = self._versions.latest()
        if latest is None:
            self.replace(rows, batch_id)
            return
        self._check_fit(rows, key, latest.manifest)
        version = self._write(rows)
        deltas = [*latest.manifest["changes"], version]
        manifest = {
            **latest.manifest,
            "changes": deltas,
            "key": key,
            "batch_id": batch_id,
        }
        if self._may_stay_pending(manifest):
            self._versions.commit(version, manifest, [manifest["snapshot"], *deltas])
        else:
            self.replace(self._merged(manifest, salted_join), batch_id)

    def _check_fit(self, rows: DataFrame, key: str, manifest: dict) -> None:
        expected_schema = StructType.fromJson(manifest["schema"]).simpleString()
        if rows.schema.simpleString() != expected_schema:
            raise ValueError(
                f"the table has the columns {expected_schema}, not {rows.schema.simpleString()}"
            )
        if manifest["key"] not in (None, key):
            raise ValueError(f"the table is keyed by {manifest['key']}, not by {key}")

    def _may_stay_pending(self, manifest: dict) -> bool:
        snapshot_bytes, *delta_bytes = (
            files.size(self._spark, self._versions.path(version))
            for version in (manifest["snapshot"], *manifest["changes"])
        )
        return (
            len(delta_bytes) <= self._max_pending
            and sum(delta_bytes) <= MAX_PENDING_SHARE * snapshot_bytes
            and self._scan(manifest, *manifest["changes"]).count() <= MAX_PENDING_ROWS
        )

    def _write(self, rows: DataFrame) -> int:
        version = self._versions.unused_number()
        rows.write.parquet(self._versions.path(version))
        return version

    def _scan(self, manifest: dict, *versions: int) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*map(self._versions.path, versions))

    def _merged(self, manifest: dict, join_fn: Callable[..., DataFrame]) -> DataFrame:
        snapshot_df = self._scan(manifest, manifest["snapshot"])
        key = manifest["key"]
        if not manifest["changes"]:
            return snapshot_df
        version = regexp_extract(
            "_metadata.file_path", r"version-(\d+)/[^/]*$", 1
        ).cast("int")
        deltas_df = self._scan(manifest, *manifest["changes"]).withColumn(
            "_version", version
        )
        latest_versions_df = deltas_df.groupBy(key).agg(
            F.max("_version").alias("_newest")
        )
        combined_df = snapshot_df.withColumn("_version", lit(0)).union(deltas_df)
        return (
            join_fn(combined_df, latest_versions_df, key, "left")
            .filter(col("_newest").isNull() | (col("_version") == col("_newest")))
            .to(snapshot_df.schema)
        )
