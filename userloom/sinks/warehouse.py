"""Loads into the warehouse users table, kept as a Parquet folder.

A load writes its rows once, to a staging folder beside the target. When they
are complete, the old table is moved aside and the new one takes its place: two
renames, whatever the size. If anything fails before that, the target is
untouched; if the second rename fails, the old table is moved back. Should the
process die between the two, the old rows are still in
``<target>.previous-...``.

A table that this process wrote itself is deleted once it is replaced. One from
an earlier run stays aside for whoever owns the storage to expire.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

USER_TABLE_SCHEMA = "name string, email string, age bigint"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a directory."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def staging_path(target: str) -> str:
    """A fresh sibling folder of ``target`` for a staged write."""
    return f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"


# Tables written by this process; only these are deleted when they are replaced.
_written_here: set[str] = set()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _fs_path(spark, source)
    if not fs.rename(path, _fs_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _put_in_place(spark: SparkSession, staging: str, target: str) -> None:
    """Make the complete table in ``staging`` the content of ``target``."""
    previous = f"{target}.previous-{uuid.uuid4().hex}"
    replaces = path_exists(spark, target)
    if replaces:
        _rename(spark, target, previous)
    try:
        _rename(spark, staging, target)
    except BaseException:
        if replaces:
            _rename(spark, previous, target)
        raise
    spark.catalog.refreshByPath(target)
    if replaces and target in _written_here:
        _remove_own(spark, previous)
    _written_here.add(target)


def load_overwrite(df: DataFrame, target: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> None:
    """Replace the target's content with ``df`` (created when absent).

    The new rows are written once and take the old ones' place only when they
    are complete, so a failed run leaves the target as it was. An empty ``df``
    leaves an empty target. ``partition_by`` lays the target out in one folder
    per value, so readers can prune by it.
    """
    spark, target = df.sparkSession, target.rstrip("/")
    staging = staging_path(target)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.save(staging)
        _put_in_place(spark, staging, target)
    finally:
        _remove_own(spark, staging)


def point_table(spark: SparkSession, table: str, path: str, schema: StructType) -> None:
    """Make the Parquet files in ``path`` the content of ``table``, created when absent."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path, "parquet", schema)


class StagedTable:
    """Rows written to a new folder, ready to become a catalog table's content.

    The catalog then points to the new folder in one step, so readers by name
    see all old or all new rows. The folder with the old rows stays for whoever
    owns the storage to expire.
    """

    def __init__(self, df: DataFrame, folder: str):
        self.spark, self.schema = df.sparkSession, df.schema
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
        df.write.parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def publish(self, table: str) -> None:
        """Make the rows the content of ``table``, created when absent."""
        point_table(self.spark, table, self.path, self.schema)

    def discard(self) -> None:
        """Remove the rows written."""
        _remove_own(self.spark, self.path)


def load_create_if_needed(df: DataFrame, target: str,
                          schema: str = USER_TABLE_SCHEMA) -> bool:
    """Load ``df`` into ``target``, creating it with ``schema`` when absent.

    Returns True when the target did not exist before the run.
    """
    created = not path_exists(df.sparkSession, target)
    fields = [part.strip().split() for part in schema.split(",")]
    typed = df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in fields])
    load_overwrite(typed, target)
    return created


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines with nulls written out as JSON null."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table read back."""
    return spark.read.parquet(target)
