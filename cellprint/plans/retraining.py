"""Keeping the cause classifier up to date as labelled reports arrive.

Of every delivery a random share of the labelled rows is held out for good: no model
is ever trained on them. After each delivery a candidate is fitted on all other rows
so far, and it replaces the model in use only if it predicts the held-out rows
better. Which rows are held out is written down once, so that a lost executor or a
later run cannot mix the two.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.operators.quality import FEATURES, class_rows, fit_forest, training_rows
from cellprint.plans.delivery_log import DeliveryLog
from cellprint.plans.fingerprint_store import content_id
from cellprint.sources.quality import parse_quality_train

_ROWS = ", ".join([*[f"{name} double" for name in FEATURES], "label double", "held_out boolean", "delivery int"])


def accuracies(models: dict[str, PipelineModel], rows: DataFrame) -> dict[str, float | None]:
    """The share of labelled rows that each model predicts correctly, in one pass
    over the rows; null without rows."""
    scored = rows.select(*FEATURES, "label")
    for name, model in models.items():
        scored = model.transform(scored).select(*scored.columns, F.col("prediction").alias(name))
    shares = [F.avg((F.col(name) == F.col("label")).cast("double")).alias(name) for name in models]
    return scored.agg(*shares).first().asDict()


class CauseClassifierStore:
    """Labelled rows, models and their scores in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, held_out_share: float = 0.3, seed: int = 42):
        self.spark = spark
        self.rows_path = os.path.join(path, "rows")
        self.models_path = os.path.join(path, "models")
        self.log = DeliveryLog(
            spark, os.path.join(path, "deliveries"),
            "n_train bigint, n_test bigint, candidate_accuracy double, current_accuracy double, promoted boolean")
        self.held_out_share = held_out_share
        self.seed = seed

    def model_path(self) -> str | None:
        """Folder of the model in use; None before the first."""
        promoted = [r["delivery"] for r in self.log.entries() if r["promoted"]]
        return os.path.join(self.models_path, f"delivery={promoted[-1]}") if promoted else None

    def learn(self, reports: DataFrame, delivery_id: str | None = None) -> bool:
        """Take in labelled reports, all cells as text, and retrain. Returns
        whether the new model goes into use. A delivery already taken in, told by
        its id or else its content, changes nothing."""
        delivery_id = delivery_id or content_id(reports)
        known = self.log.entries()
        if any(r["delivery_id"] == delivery_id for r in known):
            return False
        number = len(known) + 1
        labelled = class_rows(training_rows(parse_quality_train(reports))).select(*FEATURES, "label")
        labelled.withColumn("held_out", F.rand(self.seed + number) < self.held_out_share).write.mode(
            "overwrite").parquet(os.path.join(self.rows_path, f"delivery={number}"))

        rows = self.spark.read.schema(_ROWS).parquet(self.rows_path).where(F.col("delivery") <= number)
        n_test, n_rows = rows.agg(F.count_if("held_out"), F.count("*")).first()
        if n_rows == n_test:  # nothing to learn from yet
            self.log.append(number, delivery_id, 0, n_test, None, None, False)
            return False
        candidate = fit_forest(rows.where("NOT held_out"), self.seed)
        in_use = self.model_path()
        models = {"candidate": candidate, **({"current": PipelineModel.load(in_use)} if in_use else {})}
        share = accuracies(models, rows.where("held_out"))
        better = in_use is None or (n_test > 0 and share["candidate"] > share["current"])
        if better:
            candidate.write().overwrite().save(os.path.join(self.models_path, f"delivery={number}"))
        self.log.append(number, delivery_id, n_rows - n_test, n_test, share["candidate"], share.get("current"), better)
        return better

    def history(self) -> DataFrame:
        """One row per delivery: rows trained and scored on, both accuracies, and
        whether the candidate went into use."""
        return self.spark.createDataFrame(self.log.entries(), self.log.schema).drop("delivery_id")
