"""Bulk load of the relational ``users`` source table.

Through JDBC the table is created with typed columns when absent and its rows
replaced on reload (``truncate`` keeps the table definition). A path target
holds the same typed table as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.sinks.warehouse import load_overwrite
from userloom.sources.relational import JdbcSource


def typed_users(df: DataFrame) -> DataFrame:
    """name and email as text, age as a 32-bit integer, in that order."""
    return df.select(F.col("name").cast("string"), F.col("email").cast("string"),
                     F.col("age").cast("int"))


def seed_relational_users(df: DataFrame, target: JdbcSource | str) -> None:
    """Create the typed users table if absent and bulk-insert every row of
    ``df`` (repeats included), replacing earlier rows."""
    rows = typed_users(df)
    if isinstance(target, str):
        load_overwrite(rows, target)
        return
    (rows.write.format("jdbc").mode("overwrite")
     .option("url", target.url).option("dbtable", target.table)
     .option("truncate", "true").option("batchsize", "1000")
     .options(**target.properties).save())
