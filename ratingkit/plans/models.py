"""Factor-model jobs: fit, tune, evaluate and recommend.

Every job encodes its keys to dense ids first (the dictionaries are written
next to the model), trains ``pyspark.ml`` ALS on the encoded triples and
decodes ids again before anything is returned.  Outputs go under a fresh run
folder inside the session's checkpoint folder unless ``out`` is given; jobs
with a resumable step (the grid search) pick up where a previous run with the
same ``out`` stopped.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit import storage
from ratingkit.operators import als, catalogue, classify, keys, metrics, prepare, tuning
from ratingkit.plans import jokes
from ratingkit.sources import sinks, tables

# Grid of the book tuning report: rank x regularization x iterations.
BOOK_GRID = tuning.grid(ranks=[10, 11], regs=[0.0001, 0.01, 1.0], iters=[1, 10, 20])
# Iteration counts of the book iteration sweep, at rank 11 and regularization 0.0001.
SWEEP_ITERS = [1, 5, 10, 20, 30]
SWEEP_RANK = 11
SWEEP_REG = 0.0001
# Block counts of the block sweep; AUTOMATIC lets the data and the cluster decide.
AUTOMATIC = -1
SWEEP_BLOCKS = (AUTOMATIC, 2, 4, 5, 10, 20)


def _valid_book_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.valid_ratings(tables.book_ratings(spark, folder)).select(
        "user_id", "isbn", "rating")


def _rated_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return tables.review_log(spark, folder).where(F.col("rating").isNotNull())


# ---------------------------------------------------------------- review log


def review_fit_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Encode reviewer and item keys, fit the review preset, report training MSE.

    Every input row is scored once (its own pair's score), however often the
    pair repeats.  Writes the dictionaries, the model and the metric row.
    """
    base = out or storage.run_folder(spark, "review_fit_job")
    rows = _rated_reviews(spark, folder).select("user_key", "item_key", "rating")
    enc = als.encode(rows, "user_key", "item_key")
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    model = als.fit_preset(triples, "reviews")
    als.save(model, enc, base)
    err = metrics.error_metrics(als.score(model, triples))
    n_users = spark.read.parquet(f"{base}/user_dictionary").count()
    n_items = spark.read.parquet(f"{base}/item_dictionary").count()
    result = err.select(
        F.col("n_scored").alias("n_ratings"),
        F.lit(n_users).cast("long").alias("n_users"),
        F.lit(n_items).cast("long").alias("n_items"),
        "mse")
    return sinks.write_and_reload(result, f"{base}/metrics")


def review_als_holdout(spark: SparkSession, folder: str, train_share: float = 0.8,
                       seed: int = 42) -> DataFrame:
    """Train on about 80% of reviewer-item pairs, measure on the rest."""
    rows = _rated_reviews(spark, folder).select(
        "user_key", "item_key", "rating",
        prepare.pair_fold("user_key", "item_key", seed, train_share).alias("split"))
    return _holdout(rows, "user_key", "item_key", "reviews")


def review_top_items_for_reviewers(spark: SparkSession, folder: str, k: int = 10,
                                   out: str | None = None) -> DataFrame:
    """Each reviewer's ``k`` best unreviewed items under the review preset."""
    base = out or storage.run_folder(spark, "review_top_items_for_reviewers")
    rows = _rated_reviews(spark, folder).select("user_key", "item_key", "rating")
    enc = als.encode(rows, "user_key", "item_key")
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    model = als.fit_preset(triples, "reviews")
    recs = als.top_items_per_user(model, enc, k, exclude=triples.select("uid", "iid"))
    return sinks.write_and_reload(recs, f"{base}/recommendations")


# ---------------------------------------------------------------- books


def _encoded_books(spark: SparkSession, folder: str, base: str):
    enc = als.encode(_valid_book_ratings(spark, folder), "user_id", "isbn")
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    return enc, triples


def als_grid_search(spark: SparkSession, folder: str, out: str | None = None,
                    configs=None, parallelism: int = 3) -> DataFrame:
    """Tune rank, regularization and iterations, scoring each on its training ratings."""
    base = out or storage.run_folder(spark, "als_grid_search")
    _, triples = _encoded_books(spark, folder, base)
    results = tuning.grid_search(triples, configs or BOOK_GRID, base, parallelism=parallelism)
    ranked = tuning.rank_configs(results)
    sinks.write_table(ranked, f"{base}/leaderboard")
    return spark.read.parquet(f"{base}/leaderboard").select(
        "rank_param", "reg_param", "max_iter", "n_scored", "mse", "rmse", "prediction_spread",
        "mixed_improvement_pct", "improvement_pct", "position")


def als_iteration_sweep(spark: SparkSession, folder: str, out: str | None = None,
                        parallelism: int = 3) -> DataFrame:
    """Training MSE by iteration count at a fixed seed, and the gain over one iteration."""
    base = out or storage.run_folder(spark, "als_iteration_sweep")
    _, triples = _encoded_books(spark, folder, base)
    configs = [tuning.Config(SWEEP_RANK, SWEEP_REG, i) for i in SWEEP_ITERS]
    results = tuning.grid_search(triples, configs, base, parallelism=parallelism)
    gains = metrics.relative_improvement(results, "max_iter", 1, out="gain_pct")
    return gains.select("max_iter", "mse", "gain_pct")


def als_block_sweep(spark: SparkSession, folder: str, out: str | None = None,
                    blocks: tuple[int, ...] = SWEEP_BLOCKS) -> DataFrame:
    """Time and training error of the Books preset by the number of blocks it is trained in.

    ``AUTOMATIC`` stands for the count that all jobs use.  The settings run one after another, so their times compare; each
    row is written as it finishes.  ``position`` ranks the settings by time.
    """
    base = out or storage.run_folder(spark, "als_block_sweep")
    _, triples = _encoded_books(spark, folder, base)
    automatic = als.blocks_for(triples)
    for setting in blocks:
        n_blocks = automatic if setting == AUTOMATIC else setting
        start = time.monotonic()
        model = als.fit_preset(triples, "books", blocks=n_blocks)
        mse = metrics.mse(als.score(model, triples)).first()["mse"]
        row = (setting, n_blocks, time.monotonic() - start, mse)
        sinks.write_table(
            spark.createDataFrame([row], "block_param int, n_blocks int, seconds double, mse double").coalesce(1),
            f"{base}/settings/{setting}")
    rows = spark.read.parquet(*[f"{base}/settings/{setting}" for setting in blocks])
    order = Window.orderBy("seconds", "block_param")
    return rows.withColumn("position", F.row_number().over(order).cast("int"))


def book_als_holdout(spark: SparkSession, folder: str, train_share: float = 0.7,
                     seed: int = 42) -> DataFrame:
    """Books preset on about 70% of reader-book pairs, measured on both folds."""
    rows = _valid_book_ratings(spark, folder).withColumn(
        "split", prepare.pair_fold("user_id", "isbn", seed, train_share))
    return _holdout(rows, "user_id", "isbn", "books")


def explicit_training_gain(spark: SparkSession, folder: str, train_share: float = 0.7,
                           seed: int = 42) -> DataFrame:
    """What the Books preset gains on held-out scores when zeros are left out of its training.

    A 0 means that no score was given.  One model is fitted on all training
    ratings and one on the explicit ones; both score the same held-out explicit
    ratings, those whose reader and book have an explicit training rating.
    """
    base = storage.run_folder(spark, "explicit_training_gain")
    rows = _valid_book_ratings(spark, folder).withColumn(
        "split", prepare.pair_fold("user_id", "isbn", seed, train_share))
    encoded = sinks.write_and_reload(
        als.encode(rows, "user_id", "isbn", extra=["split"]).triples, f"{base}/triples")
    train = encoded.where(F.col("split") == "train")
    explicit = train.where(F.col("rating") > 0)
    scored = encoded.where((F.col("split") == "test") & (F.col("rating") > 0))
    trainings = {"explicit": explicit, "all": train}
    for name, ratings in trainings.items():
        if ratings.isEmpty():
            scored = scored.withColumn(name, F.lit(None).cast("double"))
        else:
            scored = als.score(als.fit_preset(ratings, "books"), scored, out=name)
    error = {name: F.avg((F.col("rating") - F.col(name)) ** 2).alias(name) for name in trainings}
    found = scored.where(F.col("explicit").isNotNull()).agg(F.count(F.lit(1)).alias("n"), *error.values()).first()
    gain = {name: (found["all"] - found[name]) / found["all"] * 100 if found["all"] else None for name in trainings}
    return spark.createDataFrame(
        [(name, trainings[name].count(), found.n, found[name], gain[name]) for name in ("all", "explicit")],
        "training string, n_train long, n_scored long, mse double, gain_pct double")


def model_gain_confidence(spark: SparkSession, folder: str, train_share: float = 0.7, seed: int = 42,
                          out: str | None = None) -> DataFrame:
    """The Books preset's held-out gain over two baselines, in percent of their error, with 95% intervals.

    The baselines predict the mean training rating and the book's mean training
    rating.  The intervals say how far the gain depends on which readers happen
    to be in the test.  Writes the scored ratings with all three predictions.
    """
    base = out or storage.run_folder(spark, "model_gain_confidence")
    rows = _valid_book_ratings(spark, folder).withColumn("split", prepare.pair_fold("user_id", "isbn", seed, train_share))
    encoded = sinks.write_and_reload(als.encode(rows, "user_id", "isbn", extra=["split", "user_id", "isbn"]).triples, f"{base}/triples")
    train, test = (encoded.where(F.col("split") == name) for name in ("train", "test"))
    books = train.groupBy("iid").agg(F.avg("rating").alias("book"))
    overall = train.agg(F.avg("rating")).first()[0]
    scored = test.withColumn("model", F.lit(None).cast("double")) if overall is None \
        else als.score(als.fit_preset(train, "books"), test, out="model")
    scored = scored.where(F.col("model").isNotNull()).join(books, "iid").select(
        "user_id", "isbn", "rating", "model", F.lit(overall).cast("double").alias("mean"), "book")
    return metrics.gain_intervals(sinks.write_and_reload(scored, f"{base}/scored"), "user_id", "model", ["mean", "book"], seed)


def _holdout(rows: DataFrame, user_key: str, item_key: str, preset: str) -> DataFrame:
    """Fit on the 'train' rows, score both splits, count unscorable rows."""
    spark = rows.sparkSession
    base = storage.run_folder(spark, f"holdout_{preset}")
    enc = als.encode(rows, user_key, item_key, extra=["split"])
    encoded = sinks.write_and_reload(enc.triples, f"{base}/triples")
    train = encoded.where(F.col("split") == "train")
    model = als.fit_preset(train, preset)
    scored = als.score(model, encoded)
    err = metrics.error_metrics(scored, by=["split"])
    return err.select(
        "split",
        (F.col("n_scored") + F.col("n_unscored")).alias("n_rows"),
        "n_scored", "n_unscored",
        F.when(F.col("n_scored") > 0, F.col("mse")).alias("mse"),
        F.when(F.col("n_scored") > 0, F.col("rmse")).alias("rmse"))


def book_recommend_job(spark: SparkSession, folder: str, k: int = 5, out: str | None = None,
                       configs=None, parallelism: int = 3) -> DataFrame:
    """The whole book job: validate, encode, tune, recommend readers for every book.

    Writes rejected ratings with their reason, the isbn and reader
    dictionaries next to the tuned models (``models/<configuration>``), the
    leaderboard and the recommendations from the best configuration.  The
    default grid holds the Books preset only.
    """
    base = out or storage.run_folder(spark, "book_recommend_job")
    raw = tables.book_ratings(spark, folder)
    kept, rejects = prepare.split_valid(raw)
    sinks.write_table(rejects.select("user_id", "isbn", "rating", "reason"), f"{base}/rejects")
    enc = als.encode(kept.select("user_id", "isbn", "rating"), "user_id", "isbn")
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    preset = als.PRESETS["books"]
    grid = configs or [tuning.Config(preset.rank, preset.reg, preset.max_iter)]
    als.save_dictionaries(enc, base)
    fitted: dict = {}
    results = tuning.grid_search(triples, grid, base, parallelism=parallelism, save_models=True,
                                 fitted=fitted)
    board = tuning.rank_configs(results)
    sinks.write_table(board, f"{base}/leaderboard")
    best = spark.read.parquet(f"{base}/leaderboard").where("best").first()
    best_cfg = tuning.Config(best.rank_param, best.reg_param, best.max_iter)
    # Fitted in this run, or by an earlier run of the same job that stopped later.
    model = fitted.get(best_cfg.name) or ALSModel.load(tuning.model_path(base, best_cfg))
    recs = als.top_users_per_item(model, enc, k)
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    result = recs.join(titles, "isbn", "left").select("isbn", "rank", "user_id", "score", "title")
    return sinks.write_and_reload(result, f"{base}/recommendations")


def reader_top_books_job(spark: SparkSession, folder: str, user_id: int | None = None,
                         k: int = 5, out: str | None = None) -> DataFrame:
    """Which ``k`` books should reader ``user_id`` read next?

    Fits the Books preset on all valid ratings and scores every rated isbn
    for that reader (already rated ones included).  Without ``user_id`` the
    most active reader is used.  The model is saved with its dictionaries.
    """
    base = out or storage.run_folder(spark, "reader_top_books_job")
    enc, triples = _encoded_books(spark, folder, base)
    model = als.fit_preset(triples, "books")
    als.save(model, enc, base)
    if user_id is None:
        top = triples.groupBy("uid").count().orderBy(F.col("count").desc(), "uid").first()
        user = enc.users.where(F.col("uid") == (top.uid if top else -1))
    else:
        user = enc.users.where(F.col("user_id") == F.lit(user_id).cast("long"))
    best = als.top_items_per_user(model, enc, k, users=user)
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    return best.join(titles, "isbn", "left").select("user_id", "rank", "isbn", "title", "score")


def similar_books_job(spark: SparkSession, folder: str, k: int = 5, out: str | None = None) -> DataFrame:
    """For every rated book the ``k`` most similar ones by the Books preset's factors, for a "similar books" list.

    Books rated only 0 have no factors to compare and are left out.  Writes the
    model with its dictionaries and the list.
    """
    base = out or storage.run_folder(spark, "similar_books_job")
    enc, triples = _encoded_books(spark, folder, base)
    model = als.fit_preset(triples, "books")
    als.save(model, enc, base)
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "title"])
    similar = als.similar_items(model, enc, k).join(titles.toDF("similar_isbn", "similar_title"), "similar_isbn", "left")
    return sinks.write_and_reload(
        similar.select("isbn", "rank", "similar_isbn", "similar_title", "similarity"), f"{base}/similar_books")


# ---------------------------------------------------------------- jokes


def joke_fit_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Number lines, unpivot, drop unrated cells, fit the wide preset and save it.

    Returns one summary row: counts of users, jokes and ratings, the
    preset, training MSE and where the model was saved.
    """
    base = out or storage.run_folder(spark, "joke_fit_job")
    long = sinks.write_and_reload(jokes.long_joke_ratings(spark, folder), f"{base}/long_ratings")
    enc = als.encode(long, "user_id", "joke_id")
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    model = als.fit_preset(triples, "wide")
    als.save(model, enc, base)
    preset = als.PRESETS["wide"]
    err = metrics.error_metrics(als.score(model, triples))
    return err.select(
        F.lit(enc.users.count()).cast("long").alias("n_users"),
        F.lit(enc.items.count()).cast("long").alias("n_jokes"),
        F.col("n_scored").alias("n_ratings"),
        F.lit(preset.rank).alias("rank"), F.lit(preset.max_iter).alias("max_iter"),
        F.lit(preset.reg).alias("reg"), F.col("mse").alias("train_mse"),
        F.lit(f"{base}/model").alias("model_path"))


def joke_onboarding_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five unseen jokes for each onboarding user, from a model trained on the
    file ratings plus the onboarding ratings."""
    base = storage.run_folder(spark, "joke_onboarding_recommendations")
    training = sinks.write_and_reload(
        jokes.joke_ratings_with_onboarding(spark, folder), f"{base}/training")
    enc = als.encode(training, "user_id", "joke_id", extra=["source"])
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    model = als.fit_preset(triples, "wide")
    onboarding = triples.where(F.col("source") == "onboarding").select("uid", "iid")
    return als.top_items_per_user(model, enc, k, exclude=onboarding, users=onboarding)


# Penalties that the joke job chooses from.
JOKE_REGS = (0.01, 0.1, 1.0, 10.0)


def recommend_jokes(spark: SparkSession, files: str, k: int = 5, regs=JOKE_REGS, train_share: float = 0.7,
                    seed: int = 42, out: str | None = None) -> DataFrame:
    """``k`` new jokes for every user of the wide rating files that match ``files``.

    Each penalty is tried on about 70% of the ratings and judged on the others;
    the best one trains the model on all of them.  Jokes that nobody or the user
    already rated are not listed.  Writes the long ratings, the held-out errors,
    the model with its dictionaries and the list.
    """
    base = out or storage.run_folder(spark, "recommend_jokes")
    ratings = sinks.write_and_reload(jokes.long_ratings_from_files(spark, files), f"{base}/long_ratings")
    split = ratings.withColumn("split", prepare.pair_fold("user_id", "joke_id", seed, train_share))
    enc = als.encode(split, "user_id", "joke_id", extra=["split"])
    triples = sinks.write_and_reload(enc.triples, f"{base}/triples")
    train, test = (triples.where(F.col("split") == name).drop("split") for name in ("train", "test"))
    preset = als.PRESETS["wide"]
    errors = tuning.rank_configs(tuning.grid_search(train, tuning.grid([preset.rank], regs, [preset.max_iter]), base, test=test))
    best = sinks.write_and_reload(errors, f"{base}/held_out_errors").where("best").first()
    model = als.fit_preset(triples, als.Preset(preset.rank, preset.max_iter, best.reg_param))
    als.save(model, enc, base)
    return sinks.write_and_reload(als.top_items_per_user(model, enc, k, exclude=triples), f"{base}/recommendations")


# ---------------------------------------------------------------- classifier


def rating_classifier_job(spark: SparkSession, folder: str, seed: int = 42,
                          train_share: float = 0.7, out: str | None = None) -> DataFrame:
    """Treat each valid rating as one of eleven classes and classify it from the
    reader id and the book's dictionary id, on a 70/30 split by pair.

    Writes the split assignment, the fitted classifier and the metric row.
    """
    base = out or storage.run_folder(spark, "rating_classifier_job")
    ratings = _valid_book_ratings(spark, folder)
    dictionary = keys.build_dictionary(ratings, "isbn", "item_id")
    rows = keys.encode_ids(ratings, dictionary, "isbn", "item_id").withColumn(
        "fold", prepare.pair_fold("user_id", "isbn", seed, train_share))
    split = sinks.write_and_reload(rows, f"{base}/split")
    data = classify.labeled_features(split, "rating", ["user_id", "item_id"])
    train = data.where(F.col("fold") == "train")
    test = data.where(F.col("fold") == "test")
    model = classify.fit_rating_classifier(train)
    model.write().overwrite().save(f"{base}/classifier")
    quality = classify.accuracy_metrics(classify.classify_ratings(model, test))
    counts = split.agg(F.count_if(F.col("fold") == "train").alias("n_train"),
                       F.count_if(F.col("fold") == "test").alias("n_test")).first()
    result = quality.select(F.lit(counts.n_train).cast("long").alias("n_train"),
                            F.lit(counts.n_test).cast("long").alias("n_test"),
                            "accuracy", "misclassified_mse")
    return sinks.write_and_reload(result, f"{base}/metrics")


def rating_features_job(spark: SparkSession, folder: str, seed: int = 42, train_share: float = 0.7,
                        out: str | None = None) -> DataFrame:
    """Whether what is known of reader and book predicts a rating better than their bare ids do.

    Compares three ways on one split by pair: always the commonest rating
    (``none``), the classifier of :func:`rating_classifier_job` (``ids``), and one
    that knows the other ratings of the reader, the book, its author, publisher
    and year and of the reader's country, and the reader's age (``profile``).
    Writes the feature table, both classifiers and the metric rows.
    """
    base = out or storage.run_folder(spark, "rating_features_job")
    ratings = _valid_book_ratings(spark, folder)
    rows = keys.encode_ids(ratings, keys.build_dictionary(ratings, "isbn", "item_id"), "isbn", "item_id") \
        .withColumn("fold", prepare.pair_fold("user_id", "isbn", seed, train_share))
    readers = catalogue.reader_profiles(tables.readers(spark, folder)).select("user_id", "country", "age")
    titles = catalogue.distinct_books(tables.books(spark, folder), ["isbn", "author", "publisher", "year"])
    known = sinks.write_and_reload(rows.join(readers, "user_id", "left").join(titles, "isbn", "left"), f"{base}/known")
    table, names = classify.cross_fitted(
        known, ["user_id", "isbn", "country", "author", "publisher", "year"], ["user_id", "isbn"], seed)
    table = table.withColumns({"age_known": F.col("age").isNotNull().cast("int"), "age": F.coalesce("age", F.lit(0))})
    table = sinks.write_and_reload(table, f"{base}/features")
    counts = table.agg(F.count_if(F.col("fold") == "train").alias("n_train"), F.count_if(F.col("fold") == "test").alias("n_test"))
    train, test = (table.where(F.col("fold") == name) for name in ("train", "test"))
    commonest = train.groupBy("rating").count().orderBy(F.desc("count"), "rating").first()
    guess = F.lit(commonest.rating if commonest else None).cast("double")
    predicted = {"none": test.select(F.col("rating").cast("double").alias("label"), guess.alias("prediction"))}
    for name, columns in (("ids", ["user_id", "item_id"]), ("profile", [*names, "age", "age_known"])):
        if commonest is None:
            predicted[name] = predicted["none"]
            continue
        model = classify.fit_rating_classifier(classify.labeled_features(train, "rating", columns), fit_intercept=name == "profile")
        model.write().overwrite().save(f"{base}/{name}")
        predicted[name] = classify.classify_ratings(model, classify.labeled_features(test, "rating", columns))
    quality = [classify.accuracy_metrics(rows).select(F.lit(name).alias("features"), "*") for name, rows in predicted.items()]
    result = reduce(DataFrame.unionByName, quality).join(counts)
    return sinks.write_and_reload(result.select("features", "n_train", "n_test", "accuracy", "misclassified_mse"), f"{base}/metrics")
