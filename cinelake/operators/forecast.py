"""Revenue forecasts by the best of several models.

Every known film is forecast by a fit that did not see it: the mean leaves out
the film itself, the other models are fitted once without each fold of films. All
models work on the logarithm of revenue; the one with the least squared error
gives all forecasts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.session import materialize

FOLDS = 3
MIN_KNOWN = 60  # with fewer films only the means compete
HASHED_WORDS = 8
GROUP_FILMS = 5.0  # weight of the overall mean within a language's
USUAL_BUDGET = 16.0  # logarithm; an unknown budget counts as usual
FARTHEST = 700.0  # e to this power is still finite

MODELS = {
    "linear": lambda: LinearRegression(featuresCol="features", labelCol="target", predictionCol="guess", regParam=0.01),
    "trees": lambda: GBTRegressor(featuresCol="features", labelCol="target", predictionCol="guess", maxDepth=3, maxIter=15, subsamplingRate=0.7, seed=1),
}


def with_features(films: DataFrame) -> DataFrame:
    """Numbers on a log scale, each with a mark of whether it is known, and hashed words."""
    finite = lambda c: F.when(F.abs(c) < float("inf"), c)
    log = lambda c: F.log1p(F.greatest(finite(F.col(c)), F.lit(0.0)))
    plain = lambda c: finite(F.col(c).cast("double"))
    numbers = {"budget_usd": F.when(F.col("budget_usd") > 0, log("budget_usd") - USUAL_BUDGET), "runtime_h": plain("runtime_h"),
               "score": plain("score") / 10, "release_year": (plain("release_year") - 2000) / 10}
    for name, value in numbers.items():
        films = films.withColumn(f"has_{name}", value.isNotNull().cast("double")).withColumn(f"x_{name}", F.coalesce(value, F.lit(0.0)))
    films = films.withColumns({c: F.coalesce(c, F.lit("")) for c in ("language", "status")})
    films = FeatureHasher(inputCols=["language", "status"], outputCol="words", numFeatures=HASHED_WORDS).transform(films)
    columns = [f"{kind}_{name}" for name in numbers for kind in ("has", "x")]
    return VectorAssembler(inputCols=[*columns, "words"], outputCol="features").transform(films)


def by_means(films: DataFrame) -> DataFrame:
    """``mean`` and ``language_mean``, each without the film's own revenue."""
    own, seen = F.coalesce("target", F.lit(0.0)), F.col("target").isNotNull().cast("int")
    all_ = films.agg(F.struct(F.sum("target").alias("s"), F.count("target").alias("n")).alias("t")).scalar()
    mean = F.try_divide(all_["s"] - own, all_["n"] - seen)
    groups = films.groupBy(F.col("language").alias("_language")).agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("_s"), F.count("target").alias("_n"))
    joined = films.join(groups, F.col("language").eqNullSafe(F.col("_language")))
    return joined.withColumn("mean", mean).withColumn(
        "language_mean", (F.col("_s") - own + GROUP_FILMS * F.col("mean")) / (F.col("_n") - seen + GROUP_FILMS)).drop("_language", "_s", "_n")


def by_fitted_model(films: DataFrame, name: str) -> DataFrame:
    """``(id, <name>)``: known films by the fit without their fold, the others by a fit on all known ones."""
    known = films.where("target is not null")
    parts = []
    for fold in range(FOLDS):
        model = MODELS[name]().fit(known.where(F.col("fold") != fold))
        parts.append(model.transform(known.where(F.col("fold") == fold)))
    parts.append(MODELS[name]().fit(known).transform(films.where("target is null")))
    return reduce(DataFrame.unionByName, [p.select("id", F.col("guess").alias(name)) for p in parts])


def forecast_revenue(films: DataFrame, comparison: str) -> DataFrame:
    """``(id, revenue_usd, predicted_usd)`` for parsed films, one row each.

    Known films have a revenue above 0; the others get a null revenue. Writes
    ``(model, error, chosen)`` to the folder ``comparison``. With fewer than two
    known films there is no forecast; with few only the means compete.
    """
    revenue = F.when((F.col("revenue_usd") > 0) & (F.col("revenue_usd") < float("inf")), F.col("revenue_usd"))
    films = materialize(films.select("id", "budget_usd", "runtime_h", "score", "release_year", "language", "status", revenue.alias("revenue_usd"))
                        .withColumn("target", F.log("revenue_usd")).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS))))
    names, guesses = ["mean", "language_mean"], by_means(films).select("id", "revenue_usd", "target", "mean", "language_mean")
    if films.agg(F.count("target")).first()[0] >= MIN_KNOWN:
        ready = materialize(with_features(films).select("id", "target", "fold", "features"))
        for name in MODELS:
            guesses = guesses.join(by_fitted_model(ready, name), "id")
            names.append(name)
    guesses = materialize(guesses)
    errors = guesses.agg(*[F.avg(F.pow(F.col(n) - F.col("target"), 2)).alias(n) for n in names]).first().asDict()
    best = min(names, key=lambda n: float("inf") if errors[n] is None else errors[n])
    films.sparkSession.createDataFrame([(n, errors[n], n == best) for n in names], "model string, error double, chosen boolean").coalesce(1).write.parquet(comparison)
    near = F.greatest(F.least(F.col(best), F.lit(FARTHEST)), F.lit(-FARTHEST))
    return guesses.select("id", "revenue_usd", F.exp(F.when(F.col(best).isNotNull(), near)).alias("predicted_usd"))
