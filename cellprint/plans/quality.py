"""Quality diagnosis jobs. Each takes (spark, root) and returns its result;
jobs that save a model or write text take an optional target path."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellprint.functions.coords import utc_day_of_seconds
from cellprint.functions.labels import cause_name
from cellprint.functions.parse import strict_int
from cellprint.operators import quality as q
from cellprint.sinks import write_text
from cellprint.sources.quality import QUALITY_KEY, parse_quality_lines, parse_quality_train
from cellprint.tables import read_table


def _parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_quality_lines(read_table(spark, root, "quality_lines"))


def _training(spark: SparkSession, root: str) -> DataFrame:
    return q.training_rows(parse_quality_train(read_table(spark, root, "quality_train")))


def report_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per report key: distinct lines and valid rows."""
    return q.group_counts(_parsed_lines(spark, root))


def transposed_reports(spark: SparkSession, root: str) -> DataFrame:
    """One row per quality report with its six strongest neighbours."""
    return q.transpose_reports(_parsed_lines(spark, root)).drop("cells")


def report_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The eight features of every quality report."""
    return q.report_features(q.transpose_reports(_parsed_lines(spark, root)))


def labelled_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled feature rows of the training reports."""
    return _training(spark, root)


def fitted_model(spark: SparkSession, root: str, model_path: str | None = None) -> PipelineModel:
    """Fit the cause classifier; save it when ``model_path`` is given."""
    model = q.fit_forest(_training(spark, root))
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def fit_summary(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Per class present in training: rows and training recall of the forest."""
    training = _training(spark, root)
    model = q.fit_forest(training)
    if model_path:
        model.write().overwrite().save(model_path)
    return q.per_class_recall(model, training)


def predictions(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    """Predicted class of every quality report with features."""
    model = model or q.fit_forest(_training(spark, root))
    return q.predict(model, report_feature_table(spark, root))


def diagnosis(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    """Predicted class and cause name of every quality report with features."""
    return q.with_cause(predictions(spark, root, model))


def diagnosis_lines(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    """'formatted report,cause' text of every diagnosed report."""
    reports = q.transpose_reports(_parsed_lines(spark, root))
    # The report text rides along with the features through the forest, so
    # each report is assembled once and nothing is joined back.
    feats = q.report_features(reports, q.formatted_line(reports).alias("report_text"))
    model = model or q.fit_forest(_training(spark, root))
    pred = q.with_cause(q.predict(model, feats))
    return pred.select(*QUALITY_KEY, F.concat_ws(",", "report_text", "cause").alias("line"))


def write_diagnosis(lines: DataFrame, out: str) -> None:
    """Write diagnosis lines as a text folder."""
    write_text(lines.select(F.col("line").alias("value")), out)


def holdout(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of five random 70/30 hold-out splits."""
    return q.holdout_accuracy(_training(spark, root))


def cause_names(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct quality label text with its class code and cause name."""
    labels = read_table(spark, root, "quality_train").select("quality").distinct()
    code = strict_int(F.col("quality"))
    return labels.select("quality", code.alias("code"), cause_name(code).alias("cause"))


def formatted_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every quality report as one comma-joined text line."""
    reports = q.transpose_reports(_parsed_lines(spark, root))
    return reports.select(*QUALITY_KEY, q.formatted_line(reports).alias("line"))


def cause_summary(spark: SparkSession, root: str, model: PipelineModel | None = None) -> DataFrame:
    """Predicted causes per serving cell and UTC day."""
    d = diagnosis(spark, root, model)
    day = utc_day_of_seconds(F.col("timetoken").try_cast("long"))
    return d.groupBy("seci", day.alias("day"), "cause").agg(
        F.count(F.lit(1)).cast("long").alias("n_reports")
    )


# Reference SQL (DuckDB, tables registered under their names).

# Distinct lines and valid rows per quality report key.
REPORT_GROUPS_SQL = """
WITH ql AS (SELECT line, string_split(line, chr(1)) AS c FROM quality_lines),
qv AS (SELECT * FROM ql WHERE len(c) = 29 AND c[25] = '1' AND c[26] = '1')
SELECT c[2] AS seci, c[3] AS enb, c[4] AS timetoken, c[19] AS msisdn, c[21] AS c20, c[22] AS c21,
       c[28] AS phr, c[29] AS sinr_ul,
       count(DISTINCT line)::BIGINT AS n_lines, count(*)::BIGINT AS n_rows
FROM qv GROUP BY ALL
"""

# Each distinct label text with its integer code and cause name.
CAUSE_NAMES_SQL = """
WITH d AS (SELECT DISTINCT quality FROM quality_train),
c AS (
  SELECT quality,
         CASE WHEN regexp_full_match(trim(quality), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(quality) AS INTEGER) END AS code
  FROM d
)
SELECT quality, code,
       CASE code WHEN 1 THEN 'weak coverage' WHEN 2 THEN 'MOD3 interference'
                 WHEN 3 THEN 'overlapping coverage' WHEN 4 THEN 'external interference'
                 WHEN 5 THEN 'suspected missing neighbour' WHEN 6 THEN 'high UE transmit power'
                 ELSE '' END AS cause
FROM c
"""
