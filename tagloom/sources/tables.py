"""Reading and overwriting tables.

A table is identified by a path, or by ``table:NAME`` for a table in the session catalog.
"""

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.schema import conform_to_schema
from tagloom.sources import files
from tagloom.sources.upsert_table import UpsertTable

MIN_BYTES_PER_TASK = 2**17
SPLIT_BYTES = 2**27
CATALOG_TABLE_PREFIX = "table:"

# Entries that Spark writes to a table folder: data files, markers and partition folders.
_TABLE_FILES_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,*=*}"


def location(spark: SparkSession, table: str) -> str:
    """Return a table's write path. Catalog tables are stored under their database location."""
    if not table.startswith(CATALOG_TABLE_PREFIX):
        return table
    database, _, name = table.removeprefix(CATALOG_TABLE_PREFIX).lower().rpartition(".")
    if not name.isidentifier():
        raise ValueError(f"{name!r} cannot name a table")
    db_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return files.join(db_uri, f"{name}.parquet")


def read_table(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Read a catalog table, a Parquet file or folder, or the current rows of an ``UpsertTable``.

    If ``schema`` is given, only its columns are read, and a missing column raises an error. A named
    table absent from the catalog (e.g. without a persistent metastore) is read from its path.
    """
    if table.startswith(CATALOG_TABLE_PREFIX) and spark.catalog.tableExists(
        table.removeprefix(CATALOG_TABLE_PREFIX)
    ):
        df = spark.table(table.removeprefix(CATALOG_TABLE_PREFIX))
    else:
        path = location(spark, table)
        upsert_table = UpsertTable(spark, path)
        df = upsert_table.read() if upsert_table.exists() else spark.read.parquet(path)
    return conform_to_schema(df, schema, table) if schema else df


def read_texts(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Like ``read_table``, but tuned for text processing, which costs far more than the scan.

    A table with a few small files would leave most cores idle, so it is repartitioned. Larger
    tables already have enough input splits and are not shuffled.
    """
    df = read_table(spark, table, schema)
    path = location(spark, table)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = files.count_glob_matches(spark, path, "*.parquet")
    if n_files >= n_cores or not files.exists(spark, path):
        return df
    size_bytes = files.size(spark, path)
    n_partitions = min(n_cores, size_bytes // MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions >= 2 * max(n_files, size_bytes // SPLIT_BYTES, 1)
        else df
    )


def check_no_path_overlap(
    spark: SparkSession, inputs: Iterable[str], outputs: Sequence[str]
) -> None:
    """Raise ``ValueError`` if writing an output would overwrite an input."""
    for source in inputs:
        for target in outputs:
            if files.is_inside(spark, location(spark, source), location(spark, target)):
                raise ValueError(f"writing {target} would replace the input {source}")


def _replace_table_path(
    spark: SparkSession, staging_path: str, path: str, write_id: str
) -> None:
    backup_path = files.join(files.get_hidden_sibling_path(path, "replaced"), write_id)
    if target_exists := files.exists(spark, path):
        files.move(spark, path, backup_path)
    try:
        files.move(spark, staging_path, path)
    except Exception:
        if target_exists:
            files.move(spark, backup_path, path)
        raise
    spark.catalog.refreshByPath(path)


def _release_table_name(spark: SparkSession, name: str, write_id: str) -> None:
    """Free a catalog name. Managed tables are renamed because dropping them deletes their data."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType == "MANAGED":
        sql_args = {"old": name, "new": f"{name}_replaced_{write_id}"}
        spark.sql("ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", sql_args)
    else:
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def write_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or overwrite a Parquet table and return a DataFrame that reads from it.

    Rows are staged next to the target and moved into place only once complete, so a failed write
    leaves the target unchanged. The previous table is backed up in the hidden sibling folder
    ``.NAME.replaced``. Raises ``FileExistsError`` if the path contains anything but a plain table.
    """
    spark = rows.sparkSession
    path = location(spark, table)
    if files.count_glob_matches(spark, path, "*") > files.count_glob_matches(
        spark, path, _TABLE_FILES_GLOB
    ):
        raise FileExistsError(f"{path} holds something other than a plain table")
    write_id = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:12]}"
    with files.draft_folder(
        spark, files.get_hidden_sibling_path(path, f"draft-{write_id}")
    ) as staging_folder:
        rows.write.partitionBy(*partition_by).parquet(
            files.join(staging_folder, "rows")
        )
        _replace_table_path(spark, files.join(staging_folder, "rows"), path, write_id)
    if not table.startswith(CATALOG_TABLE_PREFIX):
        return spark.read.schema(rows.schema).parquet(path)
    name = table.removeprefix(CATALOG_TABLE_PREFIX)
    _release_table_name(spark, name, write_id)
    spark.catalog.createTable(
        name, path, "parquet", None if partition_by else rows.schema
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
