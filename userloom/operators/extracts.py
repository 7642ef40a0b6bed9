"""What changed between two extracts of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTRACT_DIFF_SQL = """
SELECT CASE WHEN sum(n) > 0 THEN 'added' ELSE 'removed' END AS change, name, email, age,
       CAST(abs(sum(n)) AS BIGINT) AS copies
FROM (SELECT name, email, age, 1 AS n FROM user_rows
      UNION ALL SELECT name, email, age, -1 FROM user_rows_before)
GROUP BY name, email, age HAVING sum(n) <> 0
"""


def extract_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs: ``change`` ('added' or
    'removed'), the columns of ``after``, and by how many ``copies``.

    Both extracts are grouped together once, so copies are counted before the
    shuffle and null equals null. Values are compared exactly.
    """
    columns = after.columns
    signed = (after.withColumn("_n", F.lit(1))
              .unionByName(before.select(*columns).withColumn("_n", F.lit(-1))))
    return (signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
            .select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"),
                    *columns, F.abs("_n").alias("copies")))
