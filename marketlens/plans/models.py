"""Learning jobs on cleaned listings, built on Spark MLlib.

Each job splits by update year (2018 and later is the test set), fits a
distributed MLlib model on the training rows and reports test error next to
a simple baseline, as one row.  Features are assembled with MLlib
transformers (string indexing, one-hot encoding, vector assembly).  The
segments come from k-means over blocks of plain numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_FROM_YEAR = 2018


def _evaluate_once(rows: DataFrame, build) -> DataFrame:
    """Run ``build`` on ``rows`` held in memory, and return its checkpointed result.

    Fitting indexers and the model, scoring the test rows and the baseline
    all read the same narrow feature table; keeping it in memory for the
    job means the raw listings are scanned and parsed once.  The result is
    checkpointed before the memory is released, so it no longer depends on it.
    """
    from marketlens.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    rows = rows.persist()
    try:
        return build(rows).checkpoint()
    finally:
        rows.unpersist()


def _log1p(c: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))


def _level(c: str) -> F.Column:
    """A categorical value as a non-empty level name (NULL is its own level)."""
    return F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("NULL"))


def _categorical(names: list[str]) -> list:
    stages = []
    for name in names:
        stages.append(StringIndexer(inputCol=name, outputCol=f"{name}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{name}_idx", outputCol=f"{name}_vec", handleInvalid="keep"))
    return stages


def rating_regression(apps: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Predict ratings from listing fields; test RMSE against per-category means.

    Rows: cleaned listings rated from 1 to 5.  Features: category, content
    rating and type (one-hot), log installs, log reviews (NULL as 0, with a
    missing flag), log size and price.  The baseline predicts the training
    mean rating of the row's category, or the overall training mean.
    """
    rated = apps.where(
        F.col("rating").isNotNull() & ~F.isnan("rating") & F.col("rating").between(1.0, 5.0)
    ).select(
        _level("category").alias("category"),
        _level("content_rating").alias("content_rating"),
        _level("type").alias("type"),
        _log1p("installs").alias("log_installs"),
        _log1p("reviews").alias("log_reviews"),
        F.col("reviews").isNull().cast("double").alias("reviews_missing"),
        _log1p("size_kb").alias("log_size"),
        F.col("price").cast("double").alias("price"),
        F.col("rating").alias("label"),
        F.col("category").alias("raw_category"),
        (F.col("year") >= F.lit(TEST_FROM_YEAR)).alias("is_test"),
    )
    return _evaluate_once(rated, lambda rows: _fit_rating_model(rows, reg_param))


def _fit_rating_model(rated: DataFrame, reg_param: float) -> DataFrame:
    train = rated.where(~F.col("is_test"))
    test = rated.where(F.col("is_test"))
    numeric = ["log_installs", "log_reviews", "reviews_missing", "log_size", "price"]
    pipeline = Pipeline(
        stages=_categorical(["category", "content_rating", "type"])
        + [
            VectorAssembler(
                inputCols=["category_vec", "content_rating_vec", "type_vec", *numeric],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param),
        ]
    )
    model = pipeline.fit(train)
    category_mean = train.groupBy("raw_category").agg(F.avg("label").alias("_cat_mean"))
    category_mean = category_mean.withColumnRenamed("raw_category", "_mean_category")
    overall = train.select(F.avg("label")).scalar()
    predicted = model.transform(test)
    scored = predicted.join(
        category_mean, predicted["raw_category"].eqNullSafe(category_mean["_mean_category"]), "left"
    ).withColumn("_base", F.coalesce(F.col("_cat_mean"), overall))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("_base") - F.col("label"), 2))).alias("baseline_rmse"),
    ).select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"), "test_rows", "rmse", "baseline_rmse"
    )


def paid_app_classifier(apps: DataFrame, reg_param: float = 0.001, max_iter: int = 200) -> DataFrame:
    """Tell paid from free listings without price; test log loss against the paid share.

    Rows: cleaned listings typed Free or Paid (label 1 for Paid).  Features:
    category and content rating (one-hot), log installs, log reviews, log
    size and rating, with flags for a missing review count or rating.
    """
    rating_known = F.col("rating").isNotNull() & ~F.isnan("rating")
    rows = apps.where(F.col("type").isin("Free", "Paid")).select(
        _level("category").alias("category"),
        _level("content_rating").alias("content_rating"),
        _log1p("installs").alias("log_installs"),
        _log1p("reviews").alias("log_reviews"),
        F.col("reviews").isNull().cast("double").alias("reviews_missing"),
        _log1p("size_kb").alias("log_size"),
        F.when(rating_known, F.col("rating")).otherwise(F.lit(0.0)).alias("rating_value"),
        (~rating_known).cast("double").alias("rating_missing"),
        (F.col("type") == F.lit("Paid")).cast("double").alias("label"),
        (F.col("year") >= F.lit(TEST_FROM_YEAR)).alias("is_test"),
    )
    return _evaluate_once(rows, lambda held: _fit_paid_model(held, reg_param, max_iter))


def _fit_paid_model(rows: DataFrame, reg_param: float, max_iter: int) -> DataFrame:
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    numeric = ["log_installs", "log_reviews", "reviews_missing", "log_size", "rating_value", "rating_missing"]
    pipeline = Pipeline(
        stages=_categorical(["category", "content_rating"])
        + [
            VectorAssembler(inputCols=["category_vec", "content_rating_vec", *numeric], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(train)
    eps = 1e-15
    predicted = model.transform(test).withColumn("_p", vector_to_array(F.col("probability"))[1])
    p = F.least(F.greatest(F.col("_p"), F.lit(eps)), F.lit(1 - eps))
    share = train.select(F.avg("label")).scalar()
    q = F.least(F.greatest(share, F.lit(eps)), F.lit(1 - eps))

    def loss(prob: F.Column) -> F.Column:
        return -(F.col("label") * F.log(prob) + (F.lit(1.0) - F.col("label")) * F.log(F.lit(1.0) - prob))

    return predicted.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum("label").cast("bigint").alias("test_paid"),
        F.avg(loss(p)).alias("log_loss"),
        F.avg(loss(q)).alias("baseline_log_loss"),
    ).select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        "test_rows",
        "test_paid",
        "log_loss",
        "baseline_log_loss",
    )


def _lloyd(blocks: RDD, centres: np.ndarray, max_iter: int) -> np.ndarray:
    """Move centres to the means of their nearest points until none moves.

    A block has one row per feature.  Returns, per centre, the number and the
    sums of the points nearest to it; ties go to the first centre.
    """

    def nearest_sums(points: np.ndarray, at: np.ndarray) -> np.ndarray:
        apart = sum((points[i] - at[:, i : i + 1]) ** 2 for i in range(len(points)))
        nearest = apart.argmin(axis=0)
        return np.stack([np.bincount(nearest, w, minlength=len(at)) for w in (None, *points)], axis=1)

    for _ in range(max_iter):
        sums = blocks.map(lambda points, at=centres: nearest_sums(points, at)).reduce(np.add)
        filled = sums[:, :1] > 0
        moved = np.where(filled, sums[:, 1:] / np.where(filled, sums[:, :1], 1), centres)
        if np.array_equal(moved, centres):
            return sums
        centres = moved
    raise RuntimeError(f"k-means has not reached a fixed point after {max_iter} iterations")


def listing_segments_kmeans(apps: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 500) -> DataFrame:
    """Segment listings by installs, reviews, size and price with k-means.

    Features are log10(1 + installs), log10(1 + reviews) (NULL as 0),
    log10(1 + size_kb) and price, each standardised by its mean and
    population deviation.  MLlib picks the first centres (k-means||).  Lloyd
    iterations over all rows, held as blocks of plain numbers, then run to a
    fixed point (an error if ``max_iter`` comes first), so each reported
    centre is the mean of the rows assigned to it.
    """
    raw = apps.select(
        F.log10(F.lit(1.0) + F.col("installs").cast("double")).alias("f1"),
        F.log10(F.lit(1.0) + F.coalesce(F.col("reviews"), F.lit(0)).cast("double")).alias("f2"),
        F.log10(F.lit(1.0) + F.col("size_kb").cast("double")).alias("f3"),
        F.col("price").cast("double").alias("f4"),
    )
    names = ["f1", "f2", "f3", "f4"]
    stats = raw.agg(*[f(c).alias(f"{k}_{c}") for c in names for k, f in (("mean", F.avg), ("dev", F.stddev_pop))]).first()
    scaled = raw.select(
        *[
            F.coalesce(
                F.try_divide(F.col(c) - F.lit(stats[f"mean_{c}"]), F.lit(stats[f"dev_{c}"])), F.lit(0.0)
            ).alias(c)
            for c in names
        ]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.stack([column.to_numpy() for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array([points.tobytes()])], ["block"])

    features = VectorAssembler(inputCols=names, outputCol="features").transform(scaled).select("features").persist()
    try:
        first = KMeans(k=k, seed=seed, maxIter=0, featuresCol="features").fit(features).clusterCenters()
    finally:
        features.unpersist()
    packed = scaled.mapInArrow(pack, "block binary").rdd
    blocks = packed.map(lambda row: np.frombuffer(row.block).reshape(len(names), -1))
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums = _lloyd(blocks, np.array(first), max_iter)
    finally:
        blocks.unpersist()
    rows = [(j, int(own[0]), *(own[1:] / own[0]).tolist()) for j, own in enumerate(sums) if own[0] > 0]
    return apps.sparkSession.createDataFrame(rows, "cluster int, rows long, c1 double, c2 double, c3 double, c4 double")
