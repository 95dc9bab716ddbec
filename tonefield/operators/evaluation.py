"""Evaluation tables: confusion cells, classification reports, ROC points and bands.

Scored rows are counted once per (model, label, prediction); everything else is arithmetic on
those few cells, so evaluation costs one aggregation over the predictions whatever the size of
the test set. Ratios with a zero denominator follow each table's rule (0 or null) through
``try_divide``, which is safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SUMMARY_ROWS = ["accuracy", "macro avg", "weighted avg"]


def confusion_cells(
    scored: DataFrame, group_cols: list[str] | None = None, base_labels: tuple[int, ...] = (0, 1)
) -> DataFrame:
    """``*group, label, prediction, n`` for every pair of labels, zero cells included.

    A group's labels are the union of its true and predicted labels and ``base_labels``; the
    grid is generated from that small label array by two explodes, not by a join of tables.
    """
    group_cols = group_cols or []
    counts = scored.groupBy(*group_cols, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    base = F.array(*[F.lit(x) for x in base_labels])
    label_sets = counts.groupBy(*group_cols).agg(
        F.array_sort(
            F.array_distinct(F.concat(F.collect_set("label"), F.collect_set("prediction"), base))
        ).alias("labels")
    )
    grid = label_sets.select(*group_cols, F.explode("labels").alias("label"), "labels").select(
        *group_cols, "label", F.explode("labels").alias("prediction")
    )
    return grid.join(counts, [*group_cols, "label", "prediction"], "left").select(
        *group_cols,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def normalised_cells(cells: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Cells plus ``ratio = n / (n of the same true label)``; null when that total is 0."""
    group_cols = group_cols or []
    total = F.sum("n").over(Window.partitionBy(*group_cols, "label"))
    return cells.withColumn("ratio", F.try_divide(F.col("n").cast("double"), total.cast("double")))


def classification_report(cells: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``*group, class_label, precision, recall, f1, support`` from confusion cells.

    One row per class, then ``accuracy`` (f1 = share correct, support = all rows), ``macro avg``
    and ``weighted avg`` (weights are the true supports). A zero denominator gives 0.
    """
    g = group_cols or []
    support = cells.groupBy(*g, F.col("label").alias("cls")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(*g, F.col("prediction").alias("cls")).agg(F.sum("n").alias("predicted"))
    correct = cells.where(F.col("label") == F.col("prediction")).select(
        *g, F.col("label").alias("cls"), F.col("n").alias("tp")
    )
    per_class = support.join(predicted, [*g, "cls"]).join(correct, [*g, "cls"])

    def ratio(a: str, b: str) -> F.Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")), F.lit(0.0))

    per_class = per_class.select(
        *g, "cls", "support", "tp",
        ratio("tp", "predicted").alias("precision"),
        ratio("tp", "support").alias("recall"),
    ).withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    )
    class_rows = per_class.select(
        *g,
        F.col("cls").cast("string").alias("class_label"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("long").alias("support"),
    )
    sums = per_class.groupBy(*g).agg(
        F.sum("support").alias("all"),
        F.sum("tp").alias("right"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"),
    )
    summary = sums.select(
        *g,
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("class_label"),
                    F.lit(None).cast("double").alias("precision"),
                    F.lit(None).cast("double").alias("recall"),
                    F.coalesce(F.try_divide(F.col("right").cast("double"), F.col("all").cast("double")), F.lit(0.0)).alias("f1"),
                ),
                F.struct(
                    F.lit("macro avg").alias("class_label"),
                    F.col("macro_p").alias("precision"),
                    F.col("macro_r").alias("recall"),
                    F.col("macro_f").alias("f1"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("class_label"),
                    F.coalesce(F.try_divide(F.col("w_p"), F.col("all").cast("double")), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(F.col("w_r"), F.col("all").cast("double")), F.lit(0.0)).alias("recall"),
                    F.coalesce(F.try_divide(F.col("w_f"), F.col("all").cast("double")), F.lit(0.0)).alias("f1"),
                ),
            )
        ),
        F.col("all").cast("long").alias("support"),
    )
    return class_rows.unionByName(summary)


def roc_points(cells: DataFrame, group_cols: list[str] | None = None, positive: int = 1) -> DataFrame:
    """``*group, fpr, tpr, auc`` from hard-label cells; null when a class has no rows.

    The curve is (0,0), (fpr,tpr), (1,1), so the area is ``(1 + tpr - fpr) / 2`` (balanced
    accuracy).
    """
    g = group_cols or []
    pos = F.col("label") == positive
    hit = F.col("prediction") == positive
    agg = cells.groupBy(*g).agg(
        F.sum(F.when(~pos, F.col("n")).otherwise(0)).alias("neg"),
        F.sum(F.when(~pos & hit, F.col("n")).otherwise(0)).alias("fp"),
        F.sum(F.when(pos, F.col("n")).otherwise(0)).alias("pos"),
        F.sum(F.when(pos & hit, F.col("n")).otherwise(0)).alias("tp"),
    )
    both = (F.col("neg") > 0) & (F.col("pos") > 0)
    fpr = F.when(both, F.col("fp") / F.col("neg"))
    tpr = F.when(both, F.col("tp") / F.col("pos"))
    return agg.select(
        *g,
        fpr.cast("double").alias("fpr"),
        tpr.cast("double").alias("tpr"),
        ((1 + tpr - fpr) / 2).cast("double").alias("auc"),
    )


def mean_roc_band(fold_points: DataFrame, group_cols: list[str] | None = None, grid_size: int = 100) -> DataFrame:
    """``*group, grid_point, mean_tpr, lower, upper, mean_auc, std_auc`` over fold ROC points.

    Each fold's polyline (0,0), (f,t), (1,1) is evaluated on ``i / (grid_size - 1)`` by exploding
    a generated sequence (no join); the mean and population deviation are taken per grid point;
    the mean curve's area is a trapezoid sum with ``lag``; std_auc is the deviation of fold areas.
    """
    g = list(group_cols or [])
    if not g:
        fold_points = fold_points.withColumn("_group", F.lit(0))
        g = ["_group"]
    last = grid_size - 1
    pts = fold_points.select(*g, "fpr", "tpr", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"))
    x = F.col("i") / F.lit(float(last))
    f, t = F.col("fpr"), F.col("tpr")
    y = (
        F.when((F.col("i") == 0) & (f == 0), t)
        .when((F.col("i") == last) & (f == 1), F.lit(1.0))
        .when(x <= f, F.try_divide(t * x, f))
        .otherwise(t + (1 - t) * F.try_divide(x - f, 1 - f))
    )
    per_point = (
        pts.select(*g, "i", y.alias("y"))
        .groupBy(*g, "i")
        .agg(F.avg("y").alias("mean_tpr"), F.stddev_pop("y").alias("sd"))
    )
    by_i = Window.partitionBy(*g).orderBy("i")
    segment = (F.col("mean_tpr") + F.lag("mean_tpr").over(by_i)) / (2.0 * last)
    areas = per_point.select(*g, segment.alias("seg")).groupBy(*g).agg(F.sum("seg").alias("mean_auc"))
    spread = fold_points.groupBy(*g).agg(F.stddev_pop("auc").alias("std_auc"))
    band = per_point.join(areas, g).join(spread, g).select(
        *g,
        (F.col("i") / F.lit(float(last))).alias("grid_point"),
        "mean_tpr",
        F.greatest(F.col("mean_tpr") - F.col("sd"), F.lit(0.0)).alias("lower"),
        F.least(F.col("mean_tpr") + F.col("sd"), F.lit(1.0)).alias("upper"),
        "mean_auc",
        "std_auc",
    )
    return band.drop("_group")
