"""Quality metrics of a scored, labelled table, per group (e.g. per train/test split).

Every metric takes any DataFrame with a 0/1 label, a score or 0/1 prediction, and
optional grouping columns. Counting metrics are one aggregation. The ROC metrics
first reduce the rows to one row per (group, distinct score) and then need running
totals over scores; those come from :mod:`winscore.operators.ordering`, so a split
with very many distinct scores is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winscore.operators.ordering import running_totals


def _is(c: str, v: int) -> Column:
    return F.col(c) == v


def confusion_counts(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """tp, fp, tn, fn and positives (= tp + fn) per group."""
    return df.groupBy(*by).agg(
        F.count_if(_is(label, 1) & _is(prediction, 1)).alias("tp"),
        F.count_if(_is(label, 0) & _is(prediction, 1)).alias("fp"),
        F.count_if(_is(label, 0) & _is(prediction, 0)).alias("tn"),
        F.count_if(_is(label, 1) & _is(prediction, 0)).alias("fn"),
        F.count_if(_is(label, 1)).alias("positives"),
    )


def _with_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is(label, 1) & _is(prediction, 1)).alias("tp"),
        F.count_if(_is(label, 0) & _is(prediction, 1)).alias("fp"),
        F.count_if(_is(label, 0) & _is(prediction, 0)).alias("tn"),
        F.count_if(_is(label, 1) & _is(prediction, 0)).alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def count_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """rows, accuracy, precision, recall, weighted_f1 and f1_won per group, in one pass.

    precision and recall are of class 1 and NULL on a zero denominator. weighted_f1 is
    the F1 of each class (a zero denominator counts as 0) weighted by its share of rows.
    """
    c = _with_counts(df, label, prediction, by)
    tp, fp, tn, fn, rows = (F.col(x) for x in ("tp", "fp", "tn", "fn", "rows"))
    zero = F.lit(0.0)
    p1 = F.coalesce(_ratio(tp, tp + fp), zero)
    r1 = F.coalesce(_ratio(tp, tp + fn), zero)
    p0 = F.coalesce(_ratio(tn, tn + fn), zero)
    r0 = F.coalesce(_ratio(tn, tn + fp), zero)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    weighted = _ratio(f1_1 * (tp + fn) + f1_0 * (tn + fp), rows)
    return c.select(
        *by,
        "rows",
        _ratio(tp + tn, rows).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        weighted.alias("weighted_f1"),
        f1_1.alias("f1_won"),
    )


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str]) -> DataFrame:
    """One row per (group, distinct score) with its label-1 and label-0 row counts."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(_is(label, 1)).alias("pos"), F.count_if(_is(label, 0)).alias("neg")
    )


def _auc_from_counts(counts: DataFrame, by: Sequence[str], neg_below: Column) -> DataFrame:
    """AUC per group from per-score counts and the label-0 count strictly below each score."""
    term = F.col("pos").cast("double") * (neg_below + F.col("neg") * 0.5)
    agg = counts.groupBy(*by).agg(
        F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.sum(term).alias("_area")
    )
    valid = (F.col("_p") > 0) & (F.col("_n") > 0)
    auc = F.when(valid, F.col("_area") / (F.col("_p").cast("double") * F.col("_n")))
    return agg.select(*by, (F.col("_p") + F.col("_n")).alias("rows"), auc.alias("auc"))


def _grouping(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Use a constant group when none is given, so every metric has a group key to join on."""
    if by:
        return df, list(by)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _ungroup(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop("_all")


def roc_auc_exact(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Exact area under the ROC curve per group, tied scores counting one half.

    Equals the probability that a random label-1 row outscores a random label-0 row;
    NULL when a group lacks either label. Rows with a NULL score are not counted.
    """
    rows, keys = _grouping(df.where(F.col(score).isNotNull()), by)
    counts = score_counts(rows, label, score, keys)
    cum = running_totals(counts, keys, [F.col("score").asc()], ["neg"])
    return _ungroup(_auc_from_counts(cum, keys, F.col("cum_neg") - F.col("neg")), by)


def roc_auc_binned(
    df: DataFrame,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    bins: int = 1000,
) -> DataFrame:
    """ROC area from a curve reduced to at most ``bins`` thresholds per group.

    Distinct scores are cut into bins of about equal row mass (a single score heavier
    than one bin is a bin of its own), and rows within a bin are treated as tied. The
    error is at most half the sum over bins of (bin's share of label-1 rows) times
    (its share of label-0 rows): below 1/(2 * bins) plus the error-free exact ties.
    """
    rows, keys = _grouping(df.where(F.col(score).isNotNull()), by)
    counts = score_counts(rows, label, score, keys).withColumn("rows", F.col("pos") + F.col("neg"))
    cum = running_totals(counts, keys, [F.col("score").asc()], ["rows"])
    totals = counts.groupBy(*keys).agg(F.sum("rows").alias("_total"))
    before = F.col("cum_rows") - F.col("rows")
    bin_id = F.least(F.floor(before * bins / F.col("_total")), F.lit(bins - 1))
    binned = cum.join(totals, keys, "left").groupBy(*keys, bin_id.alias("score")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    # At most ``bins`` rows per group remain, so a plain window is bounded here.
    w = Window.partitionBy(*keys).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(w), F.lit(0))
    return _ungroup(_auc_from_counts(binned.withColumn("_below", below), keys, F.col("_below")), by)


def roc_curve_points(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """True and false positive rates at every distinct score threshold t (score >= t)."""
    rows, keys = _grouping(df.where(F.col(score).isNotNull()), by)
    counts = score_counts(rows, label, score, keys)
    cum = running_totals(counts, keys, [F.col("score").desc()], ["pos", "neg"])
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
    out = cum.join(totals, keys, "left").select(
        *keys,
        F.col("score").alias("threshold"),
        _ratio(F.col("cum_pos"), F.col("_p")).alias("tpr"),
        _ratio(F.col("cum_neg"), F.col("_n")).alias("fpr"),
    )
    return _ungroup(out, by)


def rate_by_score(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Rows, label-1 rows and their share at each distinct score."""
    return df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is(label, 1)).alias("won_rows"),
    ).withColumn("win_rate", F.col("won_rows") / F.col("rows"))


def calibration_bands(
    df: DataFrame, label: str = "won", probability: str = "win_probability", bands: int = 10
) -> DataFrame:
    """Mean predicted probability and observed rate in equal-width probability bands."""
    band = F.least(F.floor(F.col(probability) * bands).cast("int"), F.lit(bands - 1))
    return df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg(F.col(label).cast("double")).alias("win_rate"),
    )


def log_loss(df: DataFrame, label: str, probability: Column, by: Sequence[str] = ()) -> DataFrame:
    """Mean of -ln p(true class) per group, infinite when a certain prediction is wrong."""
    true_class = F.when(F.col(label) == 1, probability).otherwise(1 - probability)
    loss = F.when(true_class > 0, -F.log(true_class)).otherwise(F.lit(float("inf")))
    return df.groupBy(*by).agg(F.avg(loss).alias("log_loss"))
