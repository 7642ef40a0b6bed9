"""The consolidated users table, kept up to date with the changes of both sources.

The table is read by its catalog name. Each run writes its rows to a new folder and
then points the name to it, so readers see the changes of both sources together or not
at all, and a failed run changes nothing. Besides the users, the folder holds the
deleted documents with the version of their deletion, so that a late change can't bring
them back. The folder's parent is named after the relational extract that the rows
reflect, so a run that is repeated doesn't apply the same differences twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from userloom.functions import rules as R
from userloom.operators import changes as CH
from userloom.operators.clean import USER_COLUMNS, clean_relational_users
from userloom.session import checkpoint_root
from userloom.sinks.warehouse import point_table
from userloom.sources import DOCUMENTS, RELATIONAL

CONSOLIDATED_SCHEMA = "source string, doc_id string, name string, email string, age bigint"
_STORED_SCHEMA = f"{CONSOLIDATED_SCHEMA}, version_time timestamp, version_change_id bigint, live boolean"
# Equal users written by one task at most, before the rest goes to another.
COPIES_PER_TASK = 100_000


def _publish(relational: DataFrame, documents: DataFrame, table: str, folder: str, extract: str) -> None:
    path = f"{folder.rstrip('/')}/{extract}/{uuid.uuid4().hex}"
    users = relational.select(F.lit(RELATIONAL).alias("source"), *USER_COLUMNS, F.lit(True).alias("live"))
    content = documents.withColumn("source", F.lit(DOCUMENTS)).unionByName(users, allowMissingColumns=True)
    content.write.partitionBy("live").parquet(path)
    point_table(relational.sparkSession, table, f"{path}/live=true", StructType.fromDDL(CONSOLIDATED_SCHEMA))


def create_consolidated_users(rows: DataFrame, lines: DataFrame, table: str, folder: str, extract: str) -> None:
    """Load both sources in full into the catalog table ``table``.

    Versions of its content go to ``folder``. ``extract`` names the extract that ``rows``
    are; it becomes a folder's name.
    """
    _publish(clean_relational_users(rows), CH.snapshot_state(lines), table, folder, extract)


def _repeated(users: DataFrame) -> DataFrame:
    """Each row ``n`` times; rows repeated very often are spread over tasks."""
    parts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / COPIES_PER_TASK))
    spread = users.select("*", F.explode(parts).alias("part")).repartition("part", *USER_COLUMNS)
    here = F.least(F.lit(COPIES_PER_TASK), F.col("n") - F.col("part") * COPIES_PER_TASK).cast("int")
    return spread.select(*USER_COLUMNS, F.explode(F.array_repeat(F.lit(0), here))).select(*USER_COLUMNS)


def apply_extract_diff(users: DataFrame, diff: DataFrame) -> DataFrame:
    """Relational ``users`` (name, email, age) after the rows that ``extract_diff`` found.

    Removing one copy of a source row removes one user, also where several source rows
    were repaired to the same user. Only users that lose copies are counted; the others
    are kept as they are. Fails if more copies are removed than there are.
    """
    checkpoint_root(users.sparkSession)
    signed = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    net = (diff.select(R.default_blank_name("name").alias("name"), R.default_invalid_email("email").alias("email"),
                       R.nullify_invalid_age("age").alias("age"), signed.alias("n"))
           .groupBy(*USER_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0").checkpoint())
    fewer = net.where("n < 0").select(*(F.col(c).alias(f"less_{c}") for c in USER_COLUMNS))
    same = [F.col(c).eqNullSafe(F.col(f"less_{c}")) for c in USER_COLUMNS]
    counted = (users.join(fewer, same, "left_semi").withColumn("n", F.lit(1).cast("bigint")).unionByName(net)
               .groupBy(*USER_COLUMNS).agg(F.sum("n").alias("n")))
    missing = F.raise_error(F.lit("the removed rows aren't all in the table")).cast("boolean")
    changed = counted.where(F.when(F.col("n") < 0, missing).otherwise(F.col("n") > 0))
    return users.join(fewer, same, "left_anti").unionByName(_repeated(changed))


def refresh_consolidated_users(spark: SparkSession, table: str, folder: str, diff: DataFrame, events: DataFrame,
                               since: str, until: str) -> None:
    """Apply the changes of both sources to the table, without reading the sources in full.

    ``diff`` has the rows that differ between the relational extracts ``since`` and
    ``until``; it is passed over if the table reflects ``until`` already. ``events`` are
    changes of documents, in any order; those applied before change nothing.
    """
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    version = location.rsplit("/", 1)[0]
    reflects = version.rsplit("/", 2)[1]
    if reflects not in (since, until):
        raise ValueError(f"{table} reflects the extract {reflects}, not {since}")
    held = spark.read.schema(_STORED_SCHEMA).parquet(version)
    relational = held.where(F.col("source") == RELATIONAL).select(*USER_COLUMNS)
    if reflects == since and since != until:
        relational = apply_extract_diff(relational, diff)
    documents = held.where(F.col("source") == DOCUMENTS).select(*CH.STATE_COLUMNS)
    _publish(relational, CH.merge_changes(documents, events), table, folder, until)
