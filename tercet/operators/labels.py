"""Label sets and classification metrics.

All operations work on counts per label or label pair, so data size depends on the number of
labels rather than the number of input rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from tercet.execution import get_shuffle_parallelism
from tercet.operators.ordered import OrderedGroups

LABELS_PER_ROW = 64
NO_LABELS_MESSAGE = "nothing labelled to learn from"
METRICS = ("precision", "recall", "f1")


def label_counts(df: DataFrame) -> dict[str, int]:
    """Return the row count per ``tag``. The keys form the label set for training."""
    counts = dict(df.groupBy("tag").count().collect())
    if not counts:
        raise ValueError(NO_LABELS_MESSAGE)
    return counts


def with_tag_index(counts: DataFrame, count_col: str) -> DataFrame:
    """Add a zero-based ``tag_index``, ordered by descending count and then by tag name.

    ``counts`` has one row per ``tag`` and should be materialized because it is sampled. Very
    large tag sets are indexed in blocks.
    """
    keyed = counts.withColumns({"_all": lit(0), "_rarity": -col(count_col)})
    indexed = OrderedGroups.of(keyed, ["_all"], ["_rarity", "tag"]).with_position(
        keyed, "tag_index"
    )
    return indexed.select(
        "tag", col("tag_index").cast("int"), *counts.drop("tag").columns
    )


def fill_missing_label_pairs(
    counts: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Zero-fill the counts ``n`` to a square matrix over all non-null labels in either column.

    Blocks of matrix rows are repartitioned before exploding to spread a large matrix across tasks.
    """
    labels = counts.filter("n > 0").select(
        explode(array(first_col, second_col)).alias("label")
    )
    block_start = expr(
        f"explode(sequence(1, greatest(size(labels), 1), {LABELS_PER_ROW}))"
    )
    label_pairs = (
        labels.agg(sort_array(collect_set("label")).alias("labels"))
        .withColumn("band", block_start)
        .repartition(get_shuffle_parallelism(counts.sparkSession), "band")
        .select(
            explode(F.slice("labels", col("band"), LABELS_PER_ROW)).alias("row"),
            "labels",
        )
        .select("row", explode("labels").alias("column"))
    )
    # Null-safe equality avoids pushing a not-null filter into ``counts``, so both of its uses
    # share one computation.
    join_condition = col("row").eqNullSafe(col(first_col)) & col("column").eqNullSafe(
        col(second_col)
    )
    matrix = label_pairs.join(counts, join_condition, "left").select(
        "row", "column", "n"
    )
    return matrix.toDF(first_col, second_col, "n").fillna({"n": 0})


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each observed pair of true ``tag`` and ``predicted`` tag."""
    return predictions.groupBy("tag", "predicted").agg(count("*").alias("n"))


def confusion_matrix(confusion: DataFrame) -> DataFrame:
    return fill_missing_label_pairs(confusion, "tag", "predicted")


def metrics_per_label(confusion: DataFrame) -> DataFrame:
    """Compute support, predicted and correct counts, precision, recall and F1 per label.

    Undefined metrics are reported as 0.
    """
    unpivoted = confusion.selectExpr(
        """stack(2, tag, n, 0L, if(tag = predicted, n, 0), predicted, 0L, n, 0L)
           AS (label, support, n_predicted, n_correct)"""
    )
    totals = unpivoted.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in unpivoted.columns[1:])
    )
    return with_metrics(totals)


def with_metrics(totals: DataFrame) -> DataFrame:
    """Add the `METRICS` columns, computed from ``support``, ``n_predicted`` and ``n_correct``."""
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0) AS precision",
        "coalesce(try_divide(n_correct, support), 0) AS recall",
        "coalesce(try_divide(2 * n_correct, support + n_predicted), 0) AS f1",
    )


def classification_report(confusion: DataFrame) -> DataFrame:
    """Report precision, recall, F1 and support per tag, with micro, macro and weighted averages."""
    label_metrics = metrics_per_label(confusion)
    formulas = {
        "micro": "sum(n_correct) / sum(support)",
        "macro": "avg({0})",
        "weighted": "sum({0} * support) / sum(support)",
    }
    averages = [
        struct(
            lit("average").alias("kind"),
            lit(label).alias("label"),
            *(expr(formula.format(metric)).alias(metric) for metric in METRICS),
            F.sum("support").alias("support"),
        )
        for label, formula in formulas.items()
    ]
    average_rows = label_metrics.agg(array(*averages).alias("averages")).select(
        inline("averages")
    )
    tag_rows = label_metrics.selectExpr("'tag' AS kind", "label", *METRICS, "support")
    return tag_rows.unionByName(average_rows.fillna(0))
