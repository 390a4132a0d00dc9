"""Small table jobs: the weighted sum registered for SQL and word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellprint.operators.profiles import word_count
from cellprint.tables import read_table

# The weighted sum in SQL over the car stock table registered as a view:
# the sum of retail value times stock per make (null operands add nothing).
WEIGHTED_SUM_BY_MAKE_SQL = """
SELECT make, SUM(retail_value * stock) AS total
FROM car_stock
GROUP BY make
"""


def weighted_sum_by_make(spark: SparkSession, root: str) -> DataFrame:
    """Sum of retail value times stock per make, run as SQL on the table; views
    of the session stay as they are.

    Spark plans the SQL exactly like the DataFrame form: a partial sum per
    task, one shuffle of one row per make per task, a final sum.
    """
    query = WEIGHTED_SUM_BY_MAKE_SQL.replace("FROM car_stock", "FROM {car_stock}")
    return spark.sql(query, car_stock=read_table(spark, root, "car_stock"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of space-separated tokens over all document texts."""
    return word_count(read_table(spark, root, "documents"), "text")

# Token counts: lines split at '\n', tokens at ' ', trailing empty tokens of a
# line dropped, an empty line one '' token, a line of only spaces none.
TOKEN_COUNTS_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
t AS (
  SELECT CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM l
)
SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest(toks) AS token FROM t) GROUP BY token
"""
