"""What a store has taken in, one small row per delivery.

A store first writes what a delivery brings under the delivery's number and then
logs it. A delivery that was interrupted before has no log row: what it wrote is
never read, and the next delivery with its number replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


class DeliveryLog:
    """Rows of ``columns`` after (delivery, delivery_id) in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark = spark
        self.path = path
        self.schema = f"delivery int, delivery_id string, {columns}"

    def entries(self) -> list[Row]:
        """All rows in the order of delivery; none before the first."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path).collect()
        except AnalysisException:
            return []
        return sorted(rows, key=lambda r: r["delivery"])

    def append(self, *values: object) -> None:
        self.spark.createDataFrame([values], self.schema).write.mode("append").parquet(self.path)
