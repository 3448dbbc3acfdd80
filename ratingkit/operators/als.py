"""Explicit-feedback factor models (alternating least squares) on encoded ratings.

Training uses ``pyspark.ml.recommendation.ALS``; this module adds what the
jobs around it need:

* encoding of arbitrary keys (strings, 64-bit numbers) to dense int ids, with
  the dictionaries kept next to the model so ids can be decoded later;
* scoring that reports rows it cannot score (reader or item unseen in
  training) instead of silently dropping them;
* top-k lists decoded back to the original keys.

Presets (rank, iterations, regularization) used by the jobs are listed in
``PRESETS``.  ``pyspark.ml`` multiplies the penalty by each user's and item's
rating count, and needs an explicit block count, see :func:`block_count`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingkit.operators import keys, topk
from ratingkit.storage import checkpoint_root
from ratingkit.workers import map_batches

DEFAULT_SEED = 42
# Training is split into LEAST_BLOCKS blocks or more, but not into more than BLOCKS_PER_CORE for each core.
LEAST_BLOCKS = 10
BLOCKS_PER_CORE = 4
# Ratings in each pair of a user block and an item block.
RATINGS_PER_PAIR = 10_000
# Where there are few items, a block of them holds this many.
ITEMS_PER_BLOCK = 25
# Where fewer blocks are used than there could be, they hold no more ratings than this.
RATINGS_PER_BLOCK = 50_000_000
# Iterations between checkpoints.  What tasks sent each other stays on disk until the next one.
CHECKPOINT_EVERY = 3


@dataclass(frozen=True)
class Preset:
    rank: int
    max_iter: int
    reg: float


# Model settings of the three rating datasets.
PRESETS = {
    "books": Preset(rank=11, max_iter=20, reg=0.01),
    "reviews": Preset(rank=5, max_iter=10, reg=0.01),
    "wide": Preset(rank=20, max_iter=10, reg=10.0),
}


@dataclass
class Encoded:
    """Ratings with int ids, and the two dictionaries that map them back."""
    triples: DataFrame          # (uid int, iid int, rating double, *extra)
    users: DataFrame            # (user key, uid int)
    items: DataFrame            # (item key, iid int)
    user_key: str
    item_key: str


def encode(ratings: DataFrame, user_key: str, item_key: str, rating: str = "rating",
           extra: list[str] | None = None, num_partitions: int | None = None) -> Encoded:
    """Dense ids for both key columns of ``ratings`` and the encoded triples.

    The two dictionaries are built from two driver threads, so their short
    jobs run side by side.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        users_f = pool.submit(keys.build_dictionary, ratings, user_key, "uid", num_partitions)
        items_f = pool.submit(keys.build_dictionary, ratings, item_key, "iid", num_partitions)
        users, items = users_f.result(), items_f.result()
    triples = (
        ratings.join(users, user_key).join(items, item_key)
        .select("uid", "iid", F.col(rating).cast("double").alias("rating"), *(extra or []))
    )
    return Encoded(triples, users, items, user_key, item_key)


def block_count(n_ratings: int, cores: int, at_once: int = 1) -> int:
    """How many blocks of users, and of items, to train ``n_ratings`` ratings in.

    Every pair of blocks has its own buffers, so the count grows with the square
    root of the ratings, up to a few blocks for each core.

    In each iteration a vector goes to every block that needs it, so more blocks send
    more.  Models that are trained ``at_once`` fill the cores together: each has as many
    blocks as its share of the cores, or more where a block would hold too many ratings.
    """
    wanted = math.isqrt(n_ratings // RATINGS_PER_PAIR)
    blocks = max(LEAST_BLOCKS, min(wanted, BLOCKS_PER_CORE * cores))
    if at_once == 1:
        return blocks
    return min(blocks, max(2, math.ceil(cores / at_once), math.ceil(n_ratings / RATINGS_PER_BLOCK)))


def item_block_count(n_ratings: int, n_items: int, blocks: int) -> int:
    """How many blocks of items to train in beside ``blocks`` blocks of users.

    In each iteration a user's vector goes to every block that holds an item of
    theirs.  With few items that is every block, so there are only as many as needed.
    """
    return min(blocks, max(1, math.ceil(n_items / ITEMS_PER_BLOCK), math.ceil(n_ratings / RATINGS_PER_BLOCK)))


def blocks_for(triples: DataFrame, at_once: int = 1) -> int:
    """:func:`block_count` of these ratings on this cluster."""
    return block_count(triples.count(), triples.sparkSession.sparkContext.defaultParallelism, at_once)


def fit(triples: DataFrame, rank: int, max_iter: int, reg: float, seed: int = DEFAULT_SEED,
        blocks: int | None = None, user: str = "uid", item: str = "iid",
        rating: str = "rating", at_once: int = 1) -> ALSModel:
    """Fit explicit ALS.  Training is eager: this runs the Spark jobs.

    Users and items are each split into ``blocks`` blocks.  Without it, their numbers follow
    from the ratings (:func:`block_count`, :func:`item_block_count`) and from how many
    models are trained ``at_once``.
    """
    checkpoint_root(triples.sparkSession)
    item_blocks = blocks
    if blocks is None:
        n_ratings, n_items = triples.agg(F.count(F.lit(1)), F.countDistinct(item)).first()
        blocks = block_count(n_ratings, triples.sparkSession.sparkContext.defaultParallelism, at_once)
        item_blocks = item_block_count(n_ratings, n_items, blocks)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed,
        numUserBlocks=blocks, numItemBlocks=item_blocks,
        userCol=user, itemCol=item, ratingCol=rating,
        implicitPrefs=False, nonnegative=False,
        coldStartStrategy="nan", checkpointInterval=CHECKPOINT_EVERY,
    )
    return als.fit(triples)


def fit_preset(triples: DataFrame, preset: str | Preset, seed: int = DEFAULT_SEED,
               blocks: int | None = None) -> ALSModel:
    p = PRESETS[preset] if isinstance(preset, str) else preset
    return fit(triples, p.rank, p.max_iter, p.reg, seed, blocks)


def score(model: ALSModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Add ``out``: the model's score of each row's (uid, iid) pair.

    Scores are unclipped dot products.  Rows whose user or item has no factor
    keep a null score, so callers can count them as unscored.
    """
    model.setColdStartStrategy("nan").setPredictionCol("__p")
    scored = model.transform(rows)
    p = F.col("__p").cast("double")
    return scored.withColumn(out, F.when(~F.isnan(p), p)).drop("__p")


def _vectors(factors: DataFrame, key: str) -> DataFrame:
    return factors.select(F.col("id").alias(key), F.col("features").alias("v"))


def top_users_per_item(model: ALSModel, enc: Encoded, k: int) -> DataFrame:
    """``(item key, rank, user key, score)``: the ``k`` best users of every item.

    Equal scores go to the smaller id (ids follow the sorted key order, so that
    is the smaller key).
    """
    best = topk.best_matches(_vectors(model.itemFactors, "q"), _vectors(model.userFactors, "t"), k)
    return best.join(enc.items, F.col("q") == F.col("iid")).join(enc.users, F.col("t") == F.col("uid")).select(
        enc.item_key, "rank", enc.user_key, "score")


def top_items_per_user(model: ALSModel, enc: Encoded, k: int, exclude: DataFrame | None = None,
                       users: DataFrame | None = None) -> DataFrame:
    """``(user key, rank, item key, score)``: each user's ``k`` best items, ties to the smaller id.

    ``exclude`` holds ``(uid, iid)`` pairs that may not be listed, such as items
    already rated.  ``users`` holds the ``uid`` of those who get a list, all by default.
    """
    queries = _vectors(model.userFactors, "q")
    if users is not None:
        queries = queries.join(users.select(F.col("uid").alias("q")).distinct(), "q", "left_semi")
    if exclude is not None:
        exclude = exclude.select(F.col("uid").alias("q"), F.col("iid").alias("t"))
    best = topk.best_matches(queries, _vectors(model.itemFactors, "t"), k, exclude)
    return best.join(enc.users, F.col("q") == F.col("uid")).join(enc.items, F.col("t") == F.col("iid")).select(
        enc.user_key, "rank", enc.item_key, "score")


def similar_items(model: ALSModel, enc: Encoded, k: int) -> DataFrame:
    """``(item key, rank, similar_<item key>, similarity)``: the ``k`` other items with the most similar factors.

    The similarity is the cosine to six decimals.  An item with all-zero factors
    has none and is not listed; equal similarities go to the smaller id.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    directed = model.itemFactors.select("id", "features", length.alias("length")).where("length > 0") \
        .select("id", F.transform("features", lambda x: x / F.col("length")).alias("features"))
    found = topk.best_matches(
        _vectors(directed, "q"), _vectors(directed, "t"), k, directed.select(F.col("id").alias("q"), F.col("id").alias("t")), decimals=6)
    other = enc.items.select(F.col("iid").alias("t"), F.col(enc.item_key).alias(f"similar_{enc.item_key}"))
    return found.join(enc.items, F.col("q") == F.col("iid")).join(other, "t").select(
        enc.item_key, "rank", f"similar_{enc.item_key}", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "score")).alias("similarity"))


def _solve(rank: int, reg: float):
    """Least-squares vectors from each user's summed products."""
    upper = np.triu_indices(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.stack([batch.column(k).to_numpy() for k in range(2, batch.num_columns)], axis=1)
            n, products = batch.column("n").to_numpy(), np.empty((batch.num_rows, rank, rank))
            products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
            products += reg * n[:, None, None] * np.eye(rank)
            vectors = np.linalg.solve(products, sums[:, len(upper[0]) :, None])[:, :, 0]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, vectors.size + 1, rank, dtype=np.int32)), pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("q"), lists, batch.column("n")], ["q", "v", "n"])

    return run


def fold_in(model: ALSModel, ratings: DataFrame, reg: float) -> DataFrame:
    """``(q, v, n)``: vectors for users whom the model does not know, from their ``n`` ratings ``(q, iid, rating)``.

    With the items' factors ``f`` as they are, ``v`` minimizes
    ``sum((rating - v.f)^2) + reg * n * v.v``.  Ratings of unknown items are left
    out; users without another one get no row.  The products are summed by
    Spark, so a user may have any number of ratings.
    """
    rank = model.rank
    f = [F.col("features")[i].cast("double") for i in range(rank)]
    products = [F.sum(f[i] * f[j]).alias(f"p{i}_{j}") for i in range(rank) for j in range(i, rank)]
    weighted = [F.sum(f[i] * F.col("rating")).alias(f"r{i}") for i in range(rank)]
    known = ratings.join(model.itemFactors.select(F.col("id").alias("iid"), "features"), "iid")
    sums = known.groupBy(F.col("q").cast("long").alias("q")).agg(F.count(F.lit(1)).alias("n"), *products, *weighted)
    return sums.transform(map_batches, _solve(rank, reg), "q long, v array<double>, n long")


def save_dictionaries(enc: Encoded, path: str) -> str:
    """Write the dictionaries that decode a model's ids under ``path``."""
    enc.users.write.mode("overwrite").parquet(f"{path}/user_dictionary")
    enc.items.write.mode("overwrite").parquet(f"{path}/item_dictionary")
    return path


def save(model: ALSModel, enc: Encoded | None, path: str) -> str:
    """Save the model and, next to it, the dictionaries that decode its ids."""
    model.write().overwrite().save(f"{path}/model")
    if enc is not None:
        save_dictionaries(enc, path)
    return path


def score_factors(rows: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                  user: str = "uid", item: str = "iid", out: str = "prediction") -> DataFrame:
    """Score rows from plain factor tables ``(id, features array)``, no model object.

    The dot product is an array expression (``zip_with`` then ``aggregate``)
    evaluated in the JVM.  Rows whose user or item has no factor keep a null
    score, as in :func:`score`.
    """
    uf = user_factors.select(F.col("id").alias("__u"), F.col("features").alias("__fu"))
    itf = item_factors.select(F.col("id").alias("__i"), F.col("features").alias("__fi"))
    joined = rows.join(uf, rows[user] == uf["__u"], "left").join(
        itf, F.col(item) == itf["__i"], "left")
    dot = F.aggregate(F.zip_with("__fu", "__fi", lambda a, b: a.cast("double") * b.cast("double")),
                      F.lit(0.0), lambda acc, v: acc + v)
    return joined.withColumn(out, dot).drop("__u", "__fu", "__i", "__fi")


def join_predictions(actual: DataFrame, predicted: DataFrame,
                     keys: tuple[str, str] = ("uid", "iid")) -> DataFrame:
    """Actual ratings next to the prediction of their pair.

    ``predicted`` is reduced to one row per pair first, so a pair rated ``n``
    times yields ``n`` scored rows, never ``n * n``.
    """
    one_per_pair = predicted.dropDuplicates(list(keys))
    return actual.join(one_per_pair, list(keys), "inner")
