"""The gradient-boosted win/loss classifier: fit, score, explain, export.

The model is an MLlib ``PipelineModel`` of stock stages (sanitize, index, one-hot,
assemble, boosted trees), so it saves, loads and scores without custom code. Won is
always class 1, whatever the class balance, and ``win_probability`` is P(Won).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from winscore.operators.boosting import CHUNK, QUANTILES, as_mllib_model, grow_trees, row_codes, thresholds
from winscore.operators.encode import CLEAN, INDEX, NUMBER, encoding_stages


@dataclass(frozen=True)
class BoostingParams:
    """Boosted-tree settings: 10 rounds of depth-5 trees, 32 bins, step 0.1, logistic loss."""

    rounds: int = 10
    depth: int = 5
    bins: int = 32
    step: float = 0.1


def fit_win_model(
    train: DataFrame,
    labels: dict[str, list[str]],
    categorical: Sequence[str],
    numeric: Sequence[str],
    params: BoostingParams = BoostingParams(),
    label: str = "won",
    partitions: int | None = None,
) -> PipelineModel:
    """Encoding stages followed by boosted trees on ``label`` (1 = Won), fitted on the training rows.

    The rows are kept as codes in ``partitions`` parts, by default one per core and more only
    where a part would have over ``CHUNK`` rows: every level of every tree starts a task for each.
    """
    spark = train.sparkSession
    encoders = Pipeline(stages=encoding_stages(labels, categorical, numeric)).fit(train)
    rows = train
    for stage in encoders.stages[:-2]:
        rows = stage.transform(rows)
    numbers, indexes = [f"{c}{NUMBER}" for c in numeric], [f"{c}{INDEX}" for c in categorical]
    n = train.count()
    count = min(n, QUANTILES)
    # As one text, since an expression for each of so many shares takes long to plan.
    shares = F.split(F.lit(",".join(str((i + 0.5) / count) for i in range(count))), ",").cast("array<double>")
    spread = rows.agg(*[F.percentile_approx(c, shares, 10 * QUANTILES).alias(c) for c in numbers]).first() if numbers else []
    cuts = [thresholds(q or [], params.bins) for q in spread]
    sizes = [len(labels[c]) + 1 for c in categorical] + [len(cut) + 1 for cut in cuts]

    parts = partitions or max(spark.sparkContext.defaultParallelism, -(-n // CHUNK))
    spread_rows = near_widest(rows.select(*indexes, *numbers, label), {f"{c}{INDEX}": len(labels[c]) for c in categorical}, parts)
    codes = row_codes(spread_rows, indexes, numbers, label, cuts, sizes).persist()
    try:
        trees = grow_trees(codes, sizes, len(categorical), params.rounds, params.depth, params.step)
    finally:
        codes.unpersist()
    return PipelineModel([*encoders.stages, as_mllib_model(spark, trees, sizes, cuts)])


def near_widest(rows: DataFrame, sizes: dict[str, int], parts: int) -> DataFrame:
    """Rows in ``parts`` partitions, those with the same value of the widest column together.

    So each task has few different values to sum up. Indexes follow falling frequency: beyond
    the first ``parts``, no value has more rows than an even partition. The rows of those
    before, and of missing values, are dealt over all partitions.
    """
    own = F.xxhash64(*rows.columns)
    if not sizes:
        return rows.repartition(parts, own)
    widest = max(sizes, key=sizes.get)
    frequent = (F.col(widest) < parts) | (F.col(widest) >= sizes[widest])
    return rows.repartition(parts, widest, F.when(frequent, own))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (1.0 when P(Won) > 0.5) and ``win_probability`` to ``df``'s columns."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
        p.alias("win_probability"),
    )


def boosted_trees(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def importances(spark: SparkSession, model: PipelineModel, slots: DataFrame) -> DataFrame:
    """Impurity importance of every slot (0 for unused ones), named from ``slots``.

    The trees use few slots, and only those have an entry in the importance vector; they
    become a DataFrame joined to the slot names.
    """
    vec = boosted_trees(model).featureImportances
    used = [(int(slot), float(value)) for slot, value in zip(vec.indices, vec.values)]
    imp = spark.createDataFrame(used, "slot int, importance double")
    return slots.join(imp, "slot", "left").select(
        "slot", "feature", "kind", F.coalesce(F.col("importance"), F.lit(0.0)).alias("importance")
    )


def top_features(importance: DataFrame, k: int = 15) -> DataFrame:
    """The k largest importances, as numbers, descending; ties by feature name."""
    order = [F.col("importance").desc(), F.col("feature").asc()]
    top = importance.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature",
        "importance",
    )


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved trees as a table: one row per node of every tree, with the tree's weight.

    Reads the boosted-tree stage's own parquet data inside a saved ``PipelineModel``.
    """
    data = spark.read.parquet(f"{model_path}/stages/*GBT*/data")
    # One row per tree: its id, its metadata and its weight, by position.
    weights = spark.read.parquet(f"{model_path}/stages/*GBT*/treesMetadata").toDF(
        "treeID", "metadata", "weights"
    )
    nodes = data.select("treeID", "nodeData.*")
    return nodes.join(weights.select("treeID", "weights"), "treeID").select(
        F.col("treeID").cast("int").alias("tree"),
        F.col("weights").alias("tree_weight"),
        F.col("id").cast("int").alias("node"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.col("split.featureIndex")).cast("int").alias("slot"),
        F.when(
            (F.col("leftChild") >= 0) & (F.col("split.numCategories") < 0),
            F.col("split.leftCategoriesOrThreshold").getItem(0),
        ).alias("threshold"),
        F.when(
            (F.col("leftChild") >= 0) & (F.col("split.numCategories") >= 0),
            F.col("split.leftCategoriesOrThreshold"),
        ).alias("left_categories"),
        F.when(F.col("leftChild") >= 0, F.col("leftChild")).cast("int").alias("left_child"),
        F.when(F.col("leftChild") >= 0, F.col("rightChild")).cast("int").alias("right_child"),
        F.col("prediction").alias("prediction"),
        F.col("gain").alias("gain"),
        F.col("rawCount").cast("bigint").alias("rows"),
    )


def named_tree_nodes(spark: SparkSession, model_path: str, slots: DataFrame) -> DataFrame:
    """The nodes of :func:`tree_nodes` with the name, kind and source column of their split's slot."""
    return tree_nodes(spark, model_path).join(slots.select("slot", "feature", "kind", "source_column"), "slot", "left")


def _collected_trees(nodes: DataFrame) -> tuple[list[dict[int, Row]], list[float]]:
    """Nodes by number and weight of every tree; trees have at most 2^(depth + 1) nodes each."""
    trees: dict[int, dict[int, Row]] = {}
    weights: dict[int, float] = {}
    for r in nodes.collect():
        trees.setdefault(r["tree"], {})[r["node"]] = r
        weights[r["tree"]] = r["tree_weight"]
    return [trees[t] for t in sorted(trees)], [weights[t] for t in sorted(trees)]


def _goes_left(node: Row) -> Column:
    """Whether a row takes the left branch, from its sanitized input columns.

    A category slot is 1.0 when the column holds that slot's value.
    """
    column = node["source_column"]
    if node["kind"] == "binary":
        value = F.when(F.col(f"{column}{CLEAN}") == node["feature"][len(column) + 1 :], 1.0).otherwise(0.0)
    else:
        value = F.col(f"{column}{NUMBER}")
    if node["left_categories"] is not None:
        return value.isin(*[float(x) for x in node["left_categories"]])
    return value <= float(node["threshold"])


def _by_leaf(tree: dict[int, Row], result: Callable[[list[Row]], Column], above: Sequence[Row] = (), at: int = 0) -> Column:
    """A nested CASE over the tree that gives ``result`` of the nodes from the root to the row's leaf."""
    node = tree[at]
    path = [*above, node]
    if node["is_leaf"]:
        return result(path)
    left, right = (_by_leaf(tree, result, path, node[side]) for side in ("left_child", "right_child"))
    return F.when(_goes_left(node), left).otherwise(right)


def round_margins(nodes: DataFrame) -> list[Column]:
    """Margin of the model made of the first r trees, for r = 1..rounds, as columns.

    ``nodes`` are those of :func:`named_tree_nodes`. Every round is scored in one projection
    over the sanitized input columns. The probability is 1 / (1 + exp(-2 m)).
    """
    margins, total = [], F.lit(0.0)
    for tree, weight in zip(*_collected_trees(nodes)):
        total = total + _by_leaf(tree, lambda path: F.lit(float(path[-1]["prediction"]))) * F.lit(weight)
        margins.append(total)
    return margins


def log_odds_parts(nodes: DataFrame) -> tuple[float, Column]:
    """The base log-odds of a model, and each row's parts by source column.

    A node's value is the tree's mean prediction there. Along a row's path, each split changes
    the value, and the change belongs to the column that the split tests. The base is the sum
    of the roots' values. The second result is an array of (feature, contribution) over all
    columns the trees use, 0 for those without a split on the row's paths.
    """
    trees, weights = _collected_trees(nodes)
    features = sorted({n["source_column"] for tree in trees for n in tree.values() if not n["is_leaf"]})
    paths = []
    for tree, weight in zip(trees, weights):

        def parts(path: list[Row], scale: float = 2 * weight) -> Column:
            sums = dict.fromkeys(features, 0.0)
            for node, child in zip(path, path[1:]):
                sums[node["source_column"]] += scale * (child["prediction"] - node["prediction"])
            return F.array(*[F.lit(v) for v in sums.values()]).cast("array<double>")

        paths.append(_by_leaf(tree, parts))
    names = F.array(*[F.lit(f) for f in features]).cast("array<string>")

    def added(own: Column) -> Column:
        def total(i: Column) -> Column:
            return F.aggregate(own, F.lit(0.0), lambda sofar, path: sofar + path[i])

        return F.transform(names, lambda name, i: F.struct(name.alias("feature"), total(i).alias("contribution")))

    # Inside transform, the paths are followed once for all columns.
    base = sum(2 * weight * tree[0]["prediction"] for tree, weight in zip(trees, weights))
    return float(base), F.transform(F.array(F.array(*paths)), added)[0]
