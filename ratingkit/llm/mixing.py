"""Mixing sources to target weights by temperature, in whole blocks of documents.

The token shares of the sources are raised to an exponent between 0 (equal
weights) and 1 (shares as they are) and normalised.  The budget is as large as
the source that is cut most allows without losing a document, so every
document occurs at least once and the other sources are repeated in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import stored

#: Blocks of documents in each source; a repetition takes whole blocks.
BLOCKS = 256
#: The exponent is narrowed down to one part in STEPS for each of ROUNDS rounds.
STEPS = 16
ROUNDS = 5


def _weighted(shares: DataFrame, exponents: list[float]) -> DataFrame:
    """For each exponent the entropy of the weights (nats) and the most that a source is repeated."""
    powers = shares.select("share", F.explode(F.array(*map(F.lit, exponents))).alias("exponent")).withColumn(
        "power", F.pow("share", "exponent")
    )
    gain = F.col("power") / F.col("share")
    return powers.groupBy("exponent").agg(
        (F.log(F.sum("power")) - F.sum(F.col("power") * F.log("power")) / F.sum("power")).alias("entropy"),
        (F.max(gain) / F.min(gain)).alias("repetition"),
    )


def temperature_exponent(shares: DataFrame, repetition: float | None = None, entropy: float | None = None) -> float:
    """The exponent for positive ``share`` values that just meets one of two targets.

    ``repetition`` is the most times a source may be seen: the smallest exponent
    within it is taken.  ``entropy`` (nats) is the least evenness of the
    weights: the largest exponent that reaches it, or 0 if none does.
    """
    if (repetition is None) == (entropy is None):
        raise ValueError("give either a repetition limit or an entropy")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        points = [low + (high - low) * k / STEPS for k in range(STEPS + 1)]
        rows = {row.exponent: row for row in _weighted(shares, points).collect()}
        if not rows:
            return 1.0
        if repetition is not None:
            good = [k for k, p in enumerate(points) if rows[p].repetition <= repetition * (1 + 1e-12)]
            first = good[0] if good else STEPS
            low, high = points[max(0, first - 1)], points[first]
        else:
            good = [k for k, p in enumerate(points) if rows[p].entropy >= entropy - 1e-12]
            last = good[-1] if good else 0
            low, high = points[last], points[min(STEPS, last + 1)]
    return high if repetition is not None else low


def mix_sources(
    documents: DataFrame, repetition: float | None = None, entropy: float | None = None, seed: int = 1
) -> DataFrame:
    """``documents`` with the sources repeated to their target weights.

    Adds ``n_tokens`` (long, words of the text), ``weight`` (the target share of
    the source), ``copy`` (int, from 0) and ``position`` (int, the place of the
    document's block in this copy's permutation of the source's blocks);
    columns of these names are replaced.  Copy 0 holds every document; the last
    copy of a source holds the first blocks of its permutation, up to the
    source's part of the budget.  A null ``source`` is a source of its own.  A
    source without any word is not repeated and has weight 0.
    """
    added = ("n_tokens", "weight", "copy", "position")
    kept = [c for c in documents.columns if c.lower() not in added]
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    placed = documents.select(
        F.struct(*kept).alias("own"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("from"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int").alias("block"),
        words.cast("long").alias("n_tokens"),
    )
    blocks = stored(placed.groupBy("from", "block").agg(F.sum("n_tokens").alias("tokens")), "mixing-blocks")
    sources = blocks.groupBy("from").agg(F.sum("tokens").alias("total"))
    everything = sources.agg(F.sum("total")).first()[0] or 0
    shares = sources.filter("total > 0").select("from", "total", (F.col("total") / F.lit(max(1, everything))).alias("share"))
    exponent = temperature_exponent(shares, repetition, entropy)
    figures = shares.agg(F.sum(F.pow("share", F.lit(exponent))), F.min(F.pow("share", F.lit(exponent - 1)))).first()
    power, least = figures[0] or 1.0, figures[1] or 1.0
    targets = shares.select(
        "from",
        "total",
        (F.pow("share", F.lit(exponent)) / power).alias("weight"),
        F.greatest(F.lit(1.0), F.pow("share", F.lit(exponent - 1)) / least).alias("times"),
    )
    copies = (
        blocks.join(targets, "from", "left")
        .withColumn("times", F.coalesce("times", F.lit(1.0)))
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("times")).cast("int") - 1)))
    )
    order = Window.partitionBy("from", "copy").orderBy(F.xxhash64(F.lit(seed), "copy", "from", "block"), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    budget = (F.col("times") - F.col("copy")) * F.col("total")
    plan = (
        copies.withColumn("position", F.row_number().over(order) - 1)
        .withColumn("before", before)
        .filter((F.col("copy") == 0) | (F.col("before") + F.col("tokens") / 2 <= budget))
        .select("from", "block", "copy", "position", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    )
    return placed.join(stored(plan, "mixing-plan"), ["from", "block"]).select("own.*", *added)
