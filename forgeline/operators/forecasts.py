"""Forecasts from the history: packages about to need a fix, and effort nobody recorded.

Models are MLlib pipelines, so fitting is distributed.  Each is judged on rows
that it has not learned from.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgeline.functions import is_java, package_of
from forgeline.vocab import PKG_METRICS

#: What a package's risk is judged by.  Trees prefer earlier columns between equally good splits.
RISK_FEATURES = ["pkg_loc", *(m for m in PKG_METRICS if m != "pkg_loc"), "commits", "fixes", "smells"]

#: What an issue's report says at the start.
REPORT_COLUMNS = ["project_name", "key", "type", "priority", "versions", "summary", "description",
                  "creator_name", "reporter", "creation_date"]
#: Slots that the words of reports are hashed to.
WORD_SLOTS = 1 << 11
#: Shares of the model, against the median, that an estimate may be mixed with.
TRUST = [1.0, 0.5, 0.25, 0.1]
FOLDS = 3


def package_history(metrics: DataFrame, versions: DataFrame, releases: DataFrame, changes: DataFrame,
                    links: DataFrame, bugs: DataFrame, smells: DataFrame) -> DataFrame:
    """Measured packages of tagged versions with :data:`RISK_FEATURES` and ``needed_fix``.

    ``commits`` and ``fixes`` count the version's commits that changed Java files directly in the
    package, and those of them that are linked to a bug.  ``needed_fix`` says whether the
    next tagged version has such a fix; it is null without a next version.
    """
    place, commit = ["project_name", "version_seq", "package"], ["project_name", "commit_hash"]
    order = versions.select("project_name", "version", "version_seq")
    fixing = (links.join(bugs.select("project_name", "key"), ["project_name", "key"]).select(*commit).distinct()
              .withColumn("fixing", F.lit(1)))
    touched = (changes.select(*commit, F.explode(F.array("old_path", "new_path")).alias("path")).where(is_java("path"))
               .select(*commit, package_of("path").alias("package")).distinct()
               .join(releases.select(*commit, "version"), commit).join(order, ["project_name", "version"])
               .join(fixing, commit, "left")
               .groupBy(*place).agg(F.count("*").alias("commits"), F.count("fixing").alias("fixes")))
    fixed_next = (touched.where("fixes > 0")
                  .select("project_name", (F.col("version_seq") - 1).alias("version_seq"), "package", F.lit(True).alias("fixed")))
    last = order.groupBy("project_name").agg(F.max("version_seq").alias("last_seq"))
    smelly = smells.groupBy("project_name", "version", "package").agg(F.count("*").alias("smells"))
    return (metrics.join(order, ["project_name", "version"]).join(last, "project_name")
            .join(touched, place, "left").join(fixed_next, place, "left")
            .join(smelly, ["project_name", "version", "package"], "left")
            .select("project_name", "version", "version_seq", "package",
                    *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RISK_FEATURES],
                    F.when(F.col("version_seq") < F.col("last_seq"), F.coalesce("fixed", F.lit(False))).alias("needed_fix")))


def fit_defect_risk(packages: DataFrame) -> PipelineModel | None:
    """Boosted trees for ``needed_fix``; none without packages to learn from.

    With up to a thousand values of a feature, a split can fall between any two.
    """
    if packages.isEmpty():
        return None
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=4, maxBins=1024, seed=0)
    return Pipeline(stages=[VectorAssembler(inputCols=RISK_FEATURES, outputCol="features"), trees]).fit(
        packages.withColumn("label", F.col("needed_fix").cast("double")))


def score_defect_risk(model: PipelineModel | None, packages: DataFrame) -> DataFrame:
    """Add ``risk``, from 0 to 1; null without a model."""
    if model is None:
        return packages.withColumn("risk", F.lit(None).cast("double"))
    return model.transform(packages).select(*packages.columns, vector_to_array("probability")[1].alias("risk"))


def rank_defect_risk(history: DataFrame) -> tuple[PipelineModel | None, DataFrame, DataFrame]:
    """Rank the packages of each project's newest measured version by the risk of needing a fix in the next.

    ``history`` is the table of :func:`package_history`; it is read several times.  Returns the
    model, learned from all older versions, the ranked packages, and an evaluation: each half of these
    versions is judged by a model that has learned from the other half.
    """
    newest = Window.partitionBy("project_name")
    dated = history.withColumn("newest", F.max("version_seq").over(newest) == F.col("version_seq"))
    older, current = dated.where("not newest"), dated.where("newest")
    model = fit_defect_risk(older)
    place = newest.orderBy(F.desc("risk"), "package")
    ranked = (score_defect_risk(model, current).withColumn("rank", F.row_number().over(place))
              .select("project_name", "version", "package", "needed_fix", "risk", "rank"))
    half = F.pmod(F.xxhash64("project_name", "version"), F.lit(2))
    tested = [score_defect_risk(fit_defect_risk(older.where(half != k)), older.where(half == k)) for k in (0, 1)]
    return model, ranked, rank_quality(tested[0].unionByName(tested[1]).where("risk is not null"))


def rank_quality(scored: DataFrame) -> DataFrame:
    """Per project: packages, those that needed a fix, and the chance that one of these has a higher risk than another.

    The chance (area under the ROC curve) follows from counts per risk; it is null if all or none needed a fix.
    """
    by_risk = scored.groupBy("project_name", "risk").agg(F.count("*").alias("n"), F.count_if("needed_fix").alias("fixed"))
    below = Window.partitionBy("project_name").orderBy("risk").rowsBetween(Window.unboundedPreceding, -1)
    clean = F.col("n") - F.col("fixed")
    won = F.col("fixed") * (F.coalesce(F.sum(clean).over(below), F.lit(0)) + clean / 2)
    return (by_risk.withColumn("won", won).groupBy("project_name")
            .agg(F.sum("n").alias("packages"), F.sum("fixed").alias("needed_fix"), F.sum("won").alias("won"))
            .select("project_name", "packages", "needed_fix", F.try_divide(
                "won", F.col("needed_fix") * (F.col("packages") - F.col("needed_fix"))).alias("ranked_right")))


def report_words(issues: DataFrame) -> DataFrame:
    """Issues with what their report says at the start: ``words``, marked by field, and ``created`` in days."""
    words = lambda name: F.filter(F.split(F.lower(F.coalesce(name, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    marked = lambda name, values: F.transform(values, lambda v: F.concat(F.lit(f"{name}:"), v))
    fields = [marked(c, F.array(F.coalesce(c, F.lit("")))) for c in ("project_name", "type", "priority", "creator_name", "reporter")]
    return issues.withColumns({
        "words": F.concat(*fields, marked("version", F.coalesce("versions", F.array().cast("array<string>"))),
                          marked("summary", words("summary")), marked("description", words("description"))),
        "created": F.coalesce(F.unix_date(F.col("creation_date").cast("date")), F.lit(0)).cast("double")})


def _fit_effort(timed: DataFrame, trust: list[float]) -> PipelineModel:
    """A forest over hashed words that adds ``estimates``, one for each share of trust in the forest against the median.

    ``asinh`` evens out efforts of different magnitude, like a logarithm.
    """
    low, high, median = timed.agg(F.min("time_spent"), F.max("time_spent"),
                                  F.percentile_approx("time_spent", 0.5, 10_000)).first()
    mixed = f"sinh(t * prediction + (1 - t) * asinh({median}))"
    shares = ", ".join(f"{t}D" for t in trust)
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="slots", numFeatures=WORD_SLOTS, binary=True),
        VectorAssembler(inputCols=["created", "slots"], outputCol="features"),
        RandomForestRegressor(labelCol="label", numTrees=20, maxDepth=5, seed=0),
        SQLTransformer(statement=f"SELECT *, transform(array({shares}), t -> "
                                 f"greatest({low}D, least({high}D, {mixed}))) AS estimates FROM __THIS__"),
    ]).fit(timed.withColumn("label", F.asinh(F.col("time_spent").cast("double"))))


def fit_effort_estimator(timed: DataFrame) -> tuple[PipelineModel | None, DataFrame]:
    """Learn ``time_spent`` from reports; returns the model and its error on issues it has not seen.

    ``timed`` comes from :func:`report_words` and is read several times.  Every issue is
    estimated once by a model of the other folds.  Where reports say little, mixing in the median
    lowers the error; of :data:`TRUST`, the share with the lowest median error is taken.  Without timed
    issues there is no model.
    """
    shares, errors = [*TRUST, 0.0], None
    folded = timed.withColumn("fold", F.pmod(F.xxhash64("project_name", "key"), F.lit(FOLDS)))
    for fold in range(FOLDS):
        seen = folded.where(F.col("fold") != fold)
        if seen.isEmpty():
            continue
        found = (_fit_effort(seen, shares).transform(folded.where(F.col("fold") == fold))
                 .select(F.posexplode(F.transform("estimates", lambda e: F.abs(e - F.col("time_spent")))).alias("share", "error")))
        errors = found if errors is None else errors.unionByName(found)
    measured = {} if errors is None else {
        shares[r.share]: (r.n, r.error) for r in errors.groupBy("share").agg(
            F.count("*").alias("n"), F.percentile_approx("error", 0.5, 10_000).alias("error")).collect()}
    trust = min(TRUST, key=lambda t: measured[t][1]) if measured else TRUST[0]
    n, error = measured.get(trust, (0, None))
    report = timed.sparkSession.createDataFrame(
        [(n, trust, error, measured.get(0.0, (0, None))[1])],
        "issues long, trust double, median_error double, median_error_of_median double")
    return None if timed.isEmpty() else _fit_effort(timed, [trust]), report


def estimate_effort(model: PipelineModel | None, untimed: DataFrame) -> DataFrame:
    """Estimated seconds per issue: project_name, key, estimate (null without a model)."""
    if model is None:
        return untimed.select("project_name", "key", F.lit(None).cast("double").alias("estimate"))
    return model.transform(untimed).select("project_name", "key", F.col("estimates")[0].alias("estimate"))
