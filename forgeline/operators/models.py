"""Effort models: feature scaling and ranking, training, evaluation and scoring.

Training uses MLlib pipelines (``VectorAssembler`` plus a classifier), so
fitting is distributed; per-project statistics are aggregates joined back.
Labels are the effort classes of :mod:`forgeline.operators.labels`, with
``rank`` 1..n as the class index.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       NaiveBayes, RandomForestClassifier)
from pyspark.ml.feature import MinMaxScaler, StandardScaler, UnivariateFeatureSelector, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.vocab import CLASS_LABELS


def _q(c: str) -> str:
    return f"`{c}`"


def scale_features(matrix: DataFrame, features: list[str], by: list[str] = ("project_name",)) -> DataFrame:
    """Min-max scale each feature to [0, 1] over the rows of its group.

    A feature constant within a group scales to 0.  Group minima and maxima
    come from one aggregate (one small row per group) joined back.
    """
    keys = list(by)
    stats = matrix.groupBy(*keys).agg(
        *[F.min(_q(f)).alias(f"_mn_{i}") for i, f in enumerate(features)],
        *[F.max(_q(f)).alias(f"_mx_{i}") for i, f in enumerate(features)])
    j = matrix.join(stats, keys)
    scaled = []
    for i, f in enumerate(features):
        mn, mx = F.col(f"_mn_{i}"), F.col(f"_mx_{i}")
        scaled.append(F.when(mx > mn, (F.col(_q(f)) - mn) / (mx - mn)).otherwise(F.lit(0.0)).alias(f))
    others = [F.col(_q(c)) for c in matrix.columns if c not in set(features)]
    return j.select(*others, *scaled)


def anova_f(labelled: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """One-way ANOVA F statistic of each feature across the label groups.

    Per label group, count, mean, variance and range of every feature come from
    one aggregate (a row per label); the statistic is computed from those.
    NULL when there are fewer than two groups or no within-group variance.
    """
    x = [F.col(_q(f)).cast("double") for f in features]
    g = labelled.groupBy(label).agg(F.count("*").alias("n"), *[
        F.struct(F.avg(v).alias("mean"), F.var_pop(v).alias("var"), (F.min(v) < F.max(v)).alias("varies"))
        .alias(f"_f{i}") for i, v in enumerate(x)])
    long = g.select("n", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_f{i}").alias("x")) for i, f in enumerate(features)])).alias("f"))
    per = long.groupBy("f.feature").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("f.x.var")).alias("ssw"),
        (F.sum(F.col("n") * F.col("f.x.mean")) / F.sum("n")).alias("mean"), F.bool_or("f.x.varies").alias("varies"),
        F.collect_list(F.struct("n", F.col("f.x.mean").alias("mean"))).alias("groups"))  # one entry per label
    ssb = F.aggregate("groups", F.lit(0.0), lambda s, e: s + e["n"] * (e["mean"] - F.col("mean")) ** 2)
    f_value = F.when((F.col("k") >= 2) & (F.col("n") > F.col("k")) & F.col("varies"),
                     (ssb / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k"))))
    return per.select(F.col("feature"), f_value.alias("f_value"))


def select_top_features(labelled: DataFrame, features: list[str], k: int = 20,
                        label: str = "label") -> DataFrame:
    """The ``k`` features with the highest ANOVA F across labels (ties by name)."""
    scores = anova_f(labelled, features, label)
    w = Window.orderBy(F.desc_nulls_last("f_value"), F.asc("feature"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


#: Classifier families by name.
CLASSIFIERS = {
    "random_forest": lambda: RandomForestClassifier(numTrees=40, maxDepth=10, seed=0),
    "decision_tree": lambda: DecisionTreeClassifier(maxDepth=10, seed=0),
    "logistic_regression": lambda: LogisticRegression(maxIter=100),
    "naive_bayes": lambda: NaiveBayes(),
}

#: Feature preprocessing stages by name (applied to the assembled vector).
FEATURE_FILTERS = {
    "min_max": lambda: MinMaxScaler(inputCol="_raw", outputCol="features"),
    "standardize": lambda: StandardScaler(inputCol="_raw", outputCol="features"),
    "top_anova": lambda: UnivariateFeatureSelector(
        featuresCol="_raw", outputCol="features", labelCol="_y", selectionMode="numTopFeatures")
    .setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(20),
}


def effort_pipeline(features: list[str], classifier: str = "random_forest",
                    feature_filter: str | None = None) -> Pipeline:
    """Assembler, optional feature filter and classifier predicting ``_y`` (rank - 1)."""
    if classifier not in CLASSIFIERS:
        raise ValueError(f"unknown classifier {classifier!r}")
    stages = []
    if feature_filter is None:
        stages.append(VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"))
    else:
        if feature_filter not in FEATURE_FILTERS:
            raise ValueError(f"unknown feature filter {feature_filter!r}")
        stages.append(VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"))
        stages.append(FEATURE_FILTERS[feature_filter]())
    model = CLASSIFIERS[classifier]().setLabelCol("_y").setFeaturesCol("features")
    return Pipeline(stages=stages + [model])


def with_target(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("_y", (F.col("rank") - 1).cast("double"))


def predicted_labels(scored: DataFrame, n_classes: int = 3) -> DataFrame:
    """Add ``predicted_rank`` and ``predicted_label`` from an MLlib ``prediction``."""
    names = CLASS_LABELS[n_classes]
    m = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i + 1), F.lit(n))])
    rank = (F.col("prediction") + 1).cast("int")
    return scored.withColumn("predicted_rank", rank).withColumn("predicted_label", F.element_at(m, rank))


def train_effort_classifier(labelled: DataFrame, features: list[str], model_path: str | None = None,
                            classifier: str = "random_forest") -> tuple[PipelineModel, DataFrame]:
    """Fit the effort pipeline; optionally save it; report per-label training counts.

    The report has one row per label present: ``n_train`` and the share of
    those issues the fitted model predicts correctly.
    """
    data = with_target(labelled)
    model = effort_pipeline(features, classifier).fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data)
    report = (scored.groupBy("label", "rank").agg(
        F.count("*").alias("n_train"),
        F.avg((F.col("prediction") == F.col("_y")).cast("double")).alias("train_accuracy"))
        .select("label", F.col("rank").cast("int"), "n_train", "train_accuracy"))
    return model, report


def predict_effort(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows with a fitted effort pipeline."""
    return predicted_labels(model.transform(rows))


def cross_validated_confusion(labelled: DataFrame, features: list[str], folds: int = 10,
                              classifier: str = "random_forest") -> DataFrame:
    """Confusion matrix of k-fold predictions: each issue is predicted once by a
    model trained on the other folds.  Folds come from a hash of the key."""
    data = with_target(labelled).withColumn(
        "_fold", F.pmod(F.xxhash64("project_name", "key"), F.lit(folds)))
    preds = None
    for f in range(folds):
        train = data.where(F.col("_fold") != f)
        test = data.where(F.col("_fold") == f)
        p = effort_pipeline(features, classifier).fit(train).transform(test) \
            .select("label", "prediction")
        preds = p if preds is None else preds.unionByName(p)
    scored = predicted_labels(preds)
    return (scored.groupBy(F.col("label").alias("actual_label"), "predicted_label")
            .agg(F.count("*").alias("n")))
