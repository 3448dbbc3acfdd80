"""A rating classifier: each rating value is a class, predicted from numeric features.

Uses ``pyspark.ml`` multinomial logistic regression (L-BFGS).  Features are
assembled into a vector column with ``VectorAssembler``; the trained model and
its predictions stay in Spark, and only the metric row is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labeled_features(df: DataFrame, label: str, features: Sequence[str],
                     out: str = "features") -> DataFrame:
    """``(label double, features vector)`` plus the original columns."""
    cast = df.select("*", *[F.col(c).cast("double").alias(f"__{c}") for c in features])
    assembler = VectorAssembler(inputCols=[f"__{c}" for c in features], outputCol=out)
    return assembler.transform(cast).withColumn("label", F.col(label).cast("double")) \
        .drop(*[f"__{c}" for c in features])


# Parts of the training rows that are described by the other parts.
FOLDS = 5
# Ratings at the overall mean that every key is given besides its own.
PRIOR = 3.0


def cross_fitted(rows: DataFrame, keys: Sequence[str], pair: Sequence[str], seed: int = 42) -> tuple[DataFrame, list[str]]:
    """``rows`` with what is known of each key's other ratings, and the names of the added columns.

    For every column in ``keys``: the mean ``rating``, the share of zeros and the
    number (logarithm) of its training ratings (``fold = 'train'``).  Training
    rows are dealt to parts by ``pair``, and a row is described by the parts it is
    not in, so neither its own rating nor a repeated one enters.  Rare and
    missing keys tend to the overall figures.
    """
    part = F.when(F.col("fold") == "train", F.pmod(F.xxhash64(F.lit(seed), *pair), F.lit(FOLDS)).cast("int")).otherwise(FOLDS)
    rows = rows.withColumn("part", part)
    sums = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.count_if(F.col("rating") == 0).alias("zeros")]
    train = rows.where(F.col("fold") == "train")
    of_part = {row.part: row for row in train.groupBy("part").agg(*sums).collect()}
    others = [[row for part, row in of_part.items() if part != own] for own in range(FOLDS + 1)]
    overall = {figure: F.array(*[F.lit(float(sum(row[figure] for row in rest)) / max(1, sum(row.n for row in rest))) for rest in others])
               for figure in ("total", "zeros")}
    added = []
    for key in keys:
        parts = train.where(F.col(key).isNotNull()).groupBy(key, "part").agg(*sums)
        known = parts.groupBy(key).agg(
            F.map_from_entries(F.collect_list(F.struct("part", F.struct("n", "total", "zeros")))).alias("own"),
            *[F.sum(c).alias(c) for c in ("n", "total", "zeros")])
        rest = {c: F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.try_element_at("own", F.col("part"))[c], F.lit(0)) for c in ("n", "total", "zeros")}
        figures = {f"{key}_{name}": (rest[c] + PRIOR * F.get(overall[c], F.col("part"))) / (rest["n"] + PRIOR) for name, c in (("mean", "total"), ("zeros", "zeros"))}
        figures[f"{key}_n"] = F.log1p(rest["n"])
        rows = rows.join(known, key, "left").withColumns(figures).drop("own", "n", "total", "zeros")
        added += figures
    return rows.drop("part"), added


def fit_rating_classifier(train: DataFrame, max_iter: int = 100,
                          fit_intercept: bool = False, reg: float = 0.0) -> LogisticRegressionModel:
    """Multinomial logistic regression; the class count comes from the labels."""
    lr = LogisticRegression(family="multinomial", fitIntercept=fit_intercept, regParam=reg,
                            maxIter=max_iter, labelCol="label", featuresCol="features")
    return lr.fit(train)


def classify_ratings(model: LogisticRegressionModel, test: DataFrame) -> DataFrame:
    """Test rows with their ``prediction`` (the predicted class)."""
    return model.transform(test).drop("rawPrediction", "probability")


def accuracy_metrics(predicted: DataFrame) -> DataFrame:
    """Share of correct classes and mean squared error over the wrong ones only."""
    wrong = F.col("prediction") != F.col("label")
    return predicted.agg(
        F.avg(F.when(wrong, 0.0).otherwise(1.0)).alias("accuracy"),
        F.avg(F.when(wrong, (F.col("label") - F.col("prediction")) ** 2)).alias(
            "misclassified_mse"),
    )
