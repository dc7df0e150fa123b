"""Binary classification metrics for payers versus non-payers across decision thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
)

from ludorec.functions.measures import confusion_ratios, n_positive
from ludorec.operators.ordering import with_position, with_running_totals

N_DECILES = 10


def confusion_by_threshold(
    scored: DataFrame, keys: Sequence[str], n_steps: int = 20
) -> DataFrame:
    """Compute the confusion matrix at each threshold ``step / n_steps``.

    Rows above the threshold are predicted positive. Rows are first bucketed by the number of
    thresholds they exceed, so the data is scanned only once.
    """
    prediction = col("prediction")
    nearest_step = least(greatest(rint(prediction * n_steps), lit(0)), lit(n_steps))
    n_exceeded = nearest_step.cast("int") + (prediction > nearest_step / n_steps).cast(
        "int"
    )
    predicted_positive = (col("passed") > col("step")).cast("int")
    return (
        _count_classes(scored.withColumn("passed", n_exceeded), [*keys, "passed"])
        .withColumn("step", explode(sequence(lit(0), lit(n_steps))))
        .groupBy(*keys, "step", (col("step") / n_steps).alias("cut"))
        .agg(
            F.sum(predicted_positive * col("pos")).alias("tp"),
            F.sum(predicted_positive * col("neg")).alias("fp"),
            F.sum((1 - predicted_positive) * col("pos")).alias("fn"),
            F.sum((1 - predicted_positive) * col("neg")).alias("tn"),
        )
        .withColumns(confusion_ratios("precision", "recall", "fallout"))
    )


def find_best_thresholds(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the inclusive threshold ``min_prediction`` with the highest F1 score per key.

    Every distinct prediction is a candidate, and ties go to the highest. Keys without a positive
    row are omitted.
    """
    tp = col("pos_so_far")
    fp = col("neg_so_far")
    total_positives = col("pos_total")
    candidate = struct(
        (2 * tp / (tp + fp + total_positives)).alias("f"),
        col("prediction").alias("min_prediction"),
        tp.alias("tp"),
        fp.alias("fp"),
        (total_positives - tp).alias("fn"),
    )
    return (
        _cumulative_class_counts(scored, keys)
        .filter(total_positives > 0)
        .groupBy(*keys)
        .agg(F.max(candidate).alias("best"))
        .select(*keys, "best.min_prediction", "best.tp", "best.fp", "best.fn", "best.f")
    )


def compute_auc_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC (ties count as half) and average precision per key."""
    pos = col("pos")
    neg = col("neg")
    cumulative_pos = col("pos_so_far")
    concordant_pairs = F.sum(neg * (cumulative_pos - pos / 2))
    precision_sum = F.sum(pos * (cumulative_pos / (cumulative_pos + col("neg_so_far"))))
    return (
        _cumulative_class_counts(scored, keys)
        .groupBy(*keys)
        .agg(
            F.sum(pos).alias("n_positive"),
            F.sum(neg).alias("n_negative"),
            try_divide(concordant_pairs, F.sum(pos).cast("double") * F.sum(neg)).alias(
                "auc"
            ),
            try_divide(precision_sum, F.sum(pos)).alias("average_precision"),
        )
    )


def decile_lift(scored: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Compute the positive count, mean prediction, lift and cumulative gain per exact decile."""
    ranked = with_position(
        scored.select(*keys, "prediction", tie_break, "rating"),
        [desc("prediction"), tie_break],
        keys,
    )
    decile = expr(f"int({N_DECILES} * position div group_size) + 1").alias("decile")
    group_window = Window.partitionBy(*keys)
    total_positives = F.sum("n_positive").over(group_window)
    base_rate = total_positives / F.sum("n_rows").over(group_window)
    cumulative_positives = F.sum("n_positive").over(group_window.orderBy("decile"))
    return (
        ranked.groupBy(*keys, decile)
        .agg(
            count("*").alias("n_rows"),
            n_positive(),
            avg("prediction").alias("mean_prediction"),
        )
        .withColumn("lift", try_divide(col("n_positive") / col("n_rows"), base_rate))
        .withColumn("gain", try_divide(cumulative_positives, total_positives))
    )


def _count_classes(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    is_positive = col("rating") > 0
    return scored.groupBy(*keys).agg(
        count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg")
    )


def _cumulative_class_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count classes per distinct prediction, with running totals in descending prediction order."""
    counts = _count_classes(scored, [*keys, "prediction"])
    return with_running_totals(counts, ["pos", "neg"], [desc("prediction")], keys)
