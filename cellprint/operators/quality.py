"""Poor-radio-quality diagnosis.

Query lines are grouped into reports by eight key cells, each report keeps its
six strongest neighbours, eight features are derived, and a random forest
predicts one of seven classes (0 = no problem, 1-6 = a cause).

Repeated lines collapse map-side, and only the six strongest lines of a report
are kept before the shuffle; streams gather a report's distinct lines instead.
The forest is trained with ``pyspark.ml`` (distributed tree induction); only
the fitted model, a few kilobytes, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellprint.functions.labels import cause_name
from cellprint.sources.delimited import split_fields
from cellprint.sources.quality import QUALITY_KEY, QUALITY_SEP

FEATURES = ["f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8"]
N_CLASSES = 7
TOP_NEIGHBOURS = 6
# Forest settings of the cause classifier.
FOREST = dict(numTrees=8, maxDepth=4, maxBins=100, impurity="gini", featureSubsetStrategy="auto")
# Co-frequency neighbours: same earfcn and serving/neighbour rsrp within 6 dB.
CO_FREQUENCY_DB = 6.0


def group_counts(parsed: DataFrame) -> DataFrame:
    """Per report key: distinct line texts and valid rows."""
    return parsed.groupBy(*QUALITY_KEY).agg(
        F.count_distinct("line").cast("long").alias("n_lines"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def line_struct() -> Column:
    """The per-line values a report needs, sortable by neighbour strength."""
    return F.struct(
        F.col("n_rsrp").alias("rsrp"),
        F.col("n_pci").alias("pci"),
        F.col("n_earfcn").alias("earfcn"),
        F.col("line").alias("line"),
        F.col("s_earfcn").alias("s_earfcn"),
        F.col("s_pci").alias("s_pci"),
        F.col("s_rsrp").alias("s_rsrp"),
        F.col("numeric_ok").alias("ok"),
        F.col("f").alias("f"),
    )


def collect_lines(parsed: DataFrame) -> DataFrame:
    """Per report key, the set of its distinct lines."""
    return parsed.groupBy(*QUALITY_KEY).agg(F.collect_set(line_struct()).alias("lines"))


def _report_columns(g: DataFrame, cells: Column | None = None) -> DataFrame:
    """Report columns from per-key ``lines`` ordered strongest first;
    ``cells`` are the first line's cells (default: its ``f`` field)."""
    first = F.col("lines")[0]
    cells = first["f"] if cells is None else cells
    neighbours = F.transform(
        F.slice("lines", 1, TOP_NEIGHBOURS),
        lambda x: F.struct(
            x["pci"].alias("pci"), x["earfcn"].alias("earfcn"), x["rsrp"].alias("rsrp"),
            F.lit(0.0).alias("rsrq"),
        ),
    )
    return g.select(
        *QUALITY_KEY,
        first["s_earfcn"].alias("s_earfcn"),
        first["s_pci"].alias("s_pci"),
        first["s_rsrp"].alias("s_rsrp"),
        F.col("phr").try_cast("double").alias("phr_value"),
        F.col("sinr_ul").try_cast("double").alias("sinr_value"),
        neighbours.alias("neighbours"),
        cells.alias("cells"),
    )


def transpose_collected(g: DataFrame) -> DataFrame:
    """Reports from collected line sets (see transpose_reports); used where a
    report's lines are gathered in streaming state."""
    g = g.where(F.forall("lines", lambda x: x["ok"]))
    return _report_columns(g.select(*QUALITY_KEY, F.reverse(F.array_sort("lines")).alias("lines")))


def transpose_reports(parsed: DataFrame) -> DataFrame:
    """One report per key over its distinct lines.

    A report with any line whose numeric cells do not parse is dropped.
    Lines are ordered by neighbour rsrp, pci, earfcn (then line text), all
    descending; the first six give the neighbours (rsrq 0) and the first line
    gives the serving values and the original cells.

    No report's lines are gathered whole: repeated lines collapse map-side
    (identical text means identical key and values), the parse check reads the
    first-ranked line (failing lines rank first), and the six strongest lines come
    from a ``row_number() <= 6`` window, which Spark limits per key before the
    shuffle. A report key holding any number of lines costs at most six rows
    per task.
    """
    values = ["n_rsrp", "n_pci", "n_earfcn", "s_earfcn", "s_pci", "s_rsrp", "numeric_ok"]
    # Every column is a function of the line text, so distinct rows are the
    # distinct lines; all-key grouping lets Spark combine copies in a hash map.
    lines = parsed.select(*QUALITY_KEY, "line", *values).distinct()
    # A line that fails the number check sorts first, so a report has such a
    # line exactly when its first-ranked line fails; otherwise the order is
    # strongest first.
    order = Window.partitionBy(*QUALITY_KEY).orderBy(
        F.col("numeric_ok").asc(),
        F.col("n_rsrp").desc(), F.col("n_pci").desc(), F.col("n_earfcn").desc(), F.col("line").desc(),
    )
    top = lines.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= TOP_NEIGHBOURS)
    entry = F.struct(
        "_rank",
        F.col("n_rsrp").alias("rsrp"), F.col("n_pci").alias("pci"), F.col("n_earfcn").alias("earfcn"),
        "line", "s_earfcn", "s_pci", "s_rsrp", F.col("numeric_ok").alias("ok"),
    )
    g = top.groupBy(*QUALITY_KEY).agg(F.array_sort(F.collect_list(entry)).alias("lines"))
    g = g.where(F.col("lines")[0]["ok"])
    cells = split_fields(F.col("lines")[0]["line"], QUALITY_SEP, drop_trailing_empty=False)
    return _report_columns(g, cells)


def feature_columns(
    s_rsrp: Column, s_earfcn: Column, s_pci: Column, phr: Column, sinr: Column, neighbours: Column
) -> list[Column]:
    """The eight features; all null for a report without neighbours.

    f1 serving rsrp; f2 co-frequency neighbours; f3 co-frequency neighbours
    with the serving pci mod 3; f4 PHR; f5 uplink SINR; f6 first neighbour
    rsrp; f7 last neighbour rsrp; f8 = f1 - f6.
    """
    co = F.filter(
        neighbours,
        lambda n: (n["earfcn"] == s_earfcn) & (F.abs(s_rsrp - n["rsrp"]) <= F.lit(CO_FREQUENCY_DB)),
    )
    mod3 = F.filter(co, lambda n: (n["pci"] % 3) == (s_pci % 3))
    has = F.size(neighbours) > 0
    f6 = F.element_at(neighbours, 1)["rsrp"]
    values = [
        s_rsrp,
        F.size(co),
        F.size(mod3),
        phr,
        sinr,
        f6,
        F.element_at(neighbours, -1)["rsrp"],
        s_rsrp - f6,
    ]
    return [F.when(has, v.cast("double")).alias(n) for v, n in zip(values, FEATURES)]


def report_features(reports: DataFrame, *extra: Column) -> DataFrame:
    """Transposed query reports with their eight features (and any ``extra``
    columns computed from the report, which prediction carries through)."""
    return reports.select(
        *QUALITY_KEY,
        *extra,
        *feature_columns(
            F.col("s_rsrp"), F.col("s_earfcn"), F.col("s_pci"),
            F.col("phr_value"), F.col("sinr_value"), F.col("neighbours"),
        ),
    )


def training_rows(parsed_train: DataFrame) -> DataFrame:
    """Labelled feature rows from parsed training reports (neighbours in column
    order); rows without neighbours, unparsable rows and unlabelled rows are
    skipped; repeated rows stay."""
    x = parsed_train.where(F.col("parse_ok") & F.col("label").isNotNull())
    x = x.where(F.size("neighbours") > 0)
    return x.select(
        "msisdn", "seci", "timetoken",
        *feature_columns(
            F.col("s_rsrp"), F.col("s_earfcn"), F.col("s_pci"),
            F.col("phr"), F.col("sinr_ul"), F.col("neighbours"),
        ),
        "label",
    )


def class_rows(training: DataFrame) -> DataFrame:
    """Rows whose label is a whole class number 0-6, with the label column
    marked as a 7-valued nominal attribute so the forest always has 7 classes."""
    x = training.where(
        (F.col("label") >= 0) & (F.col("label") <= N_CLASSES - 1) & (F.col("label") == F.floor("label"))
    )
    meta = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES, "name": "label"}}
    return x.withColumn("label", F.col("label").cast("double").alias("label", metadata=meta))


def forest_pipeline(seed: int = 42) -> Pipeline:
    """Feature vector (all continuous) and the random forest classifier."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", seed=seed, **FOREST)
    return Pipeline(stages=[assembler, forest])


@contextmanager
def cached_for_fitting(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` kept in executor memory (spilling to disk) while a model is fitted.

    Forest training passes over its input several times (feature metadata,
    split candidates, binned points); without the cache each pass would read
    and parse the source again. A lost executor's blocks are recomputed from
    the lineage. The blocks are released when the fit is done.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def fit_forest(training: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the cause classifier on labelled rows (labels 0-6)."""
    with cached_for_fitting(class_rows(training)) as rows:
        return forest_pipeline(seed).fit(rows)


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted class (INT) for every row with all features present."""
    x = features.where(" AND ".join(f"{c} IS NOT NULL" for c in FEATURES))
    p = model.transform(x)
    keep = [c for c in features.columns if c not in FEATURES]
    return p.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def per_class_recall(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Per label present in training: rows and the share predicted as that label."""
    p = model.transform(class_rows(training))
    return p.groupBy(F.col("label").cast("int").alias("label")).agg(
        F.count(F.lit(1)).cast("long").alias("n_train"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("train_recall"),
    )


def holdout_accuracy(training: DataFrame, runs: int = 5, seed: int = 7) -> DataFrame:
    """One row per run (run, n_test, accuracy) of ``runs`` random 70/30
    splits, each with its own seed: fit on the 70 part, score the 30 part.
    Only the fitted models pass through the driver; the scores stay a
    DataFrame."""
    parts = []
    with cached_for_fitting(class_rows(training)) as rows:
        for run in range(1, runs + 1):
            train, test = rows.randomSplit([0.7, 0.3], seed=seed * 1000 + run)
            model = forest_pipeline(seed + run).fit(train)
            parts.append(
                model.transform(test).agg(
                    F.lit(run).cast("int").alias("run"),
                    F.count(F.lit(1)).cast("long").alias("n_test"),
                    F.coalesce(
                        F.avg((F.col("prediction") == F.col("label")).cast("double")), F.lit(0.0)
                    ).alias("accuracy"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_cause(predictions: DataFrame) -> DataFrame:
    """Add the cause name of the predicted class."""
    return predictions.withColumn("cause", cause_name(F.col("prediction")))


# Original cells of the first line written before the neighbours, in order.
FORMAT_PREFIX_CELLS = [0, 13, 14, 15, 1, 2, 3, 4, 5, 6, 27, 28, 21, 20, 16, 18, 17]


def formatted_line(reports: DataFrame) -> Column:
    """Report as one comma-joined line: 17 original cells, then earfcn, pci and
    rsrp of each kept neighbour; fewer than six neighbours are padded with ','
    followed by ',,,' repeated per missing neighbour joined by ','."""
    prefix = F.concat_ws(",", *[F.col("cells")[i] for i in FORMAT_PREFIX_CELLS])
    triples = F.concat_ws(
        ",",
        F.transform(
            "neighbours",
            lambda n: F.concat_ws(
                ",", n["earfcn"].cast("string"), n["pci"].cast("string"), n["rsrp"].cast("string")
            ),
        ),
    )
    missing = F.lit(TOP_NEIGHBOURS) - F.size("neighbours")
    pad = F.when(
        missing > 0,
        F.concat(F.lit(","), F.array_join(F.array_repeat(F.lit(",,,"), missing), ",")),
    ).otherwise(F.lit(""))
    return F.concat(prefix, F.lit(","), triples, pad)
