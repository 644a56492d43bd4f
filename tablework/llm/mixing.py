"""Mix documents from several sources so that each source's share of words meets a target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import broadcast_if_small, read
from tablework.operators.relational import global_row_number
from tablework.session import materialize

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Draws tried for each source, of which the one that comes nearest to its target is used.
DRAWS = 32


def word_count(text: Column) -> Column:
    """White-space separated words of a text; 0 for null."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")
    return F.size(words).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, from a table of ``source`` and ``size`` rows.

    The sources, ordered by code point with null last, take the weights in turn. They share the
    total size by weight, but none gets more than ``max_repeats`` times its own size; what is
    cut off goes to the others by weight until no source is above its limit. The sources never
    leave the cluster: each step of the sharing reads three sums over them.
    Returns source, source_size, target and rate (target / source_size, 0 for an empty source).
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_row_number(per_source, [F.col("source").isNull(), F.col("source")],
                               rank_col="place")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    shares = materialize(ranked.select(
        "source", "source_size",
        F.get(turns, (F.col("place") - 1) % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("limit")))
    level, full = 0.0, -1
    while True:
        capped = F.col("limit") <= F.col("weight") * level
        total, taken, weight, now_full = shares.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("limit"))),
            F.sum(F.when(~capped, F.col("weight"))), F.count_if(capped)).first()
        if now_full == full or not weight:
            break
        full, level = now_full, ((total or 0) - (taken or 0.0)) / weight
    target = F.least(F.col("limit"), F.col("weight") * level)
    return shares.select("source", "source_size", target.alias("target"), F.when(
        F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def _drawn(number: Column, key: Column, rate: Column) -> Column:
    """Whether a document gets one more copy in a draw; the chance is the rate's fraction."""
    share = F.shiftrightunsigned(F.xxhash64(number, key), 11) * F.lit(2.0 ** -53)
    return share < rate - F.floor(rate)


def nearest_draws(sizes: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """The rates with ``draw``: per source the draw whose words come nearest to the target.

    ``sizes`` has source, size and key of every document. All draws are summed up in one pass.
    """
    known = rates.withColumnRenamed("source", "_of")
    tried = sizes.join(broadcast_if_small(known, 256), F.col("source").eqNullSafe(F.col("_of")))
    more = tried.groupBy("source").agg(F.array(*[
        F.sum(F.when(_drawn(F.lit(seed + i), F.col("key"), F.col("rate")), F.col("size"))
              .otherwise(0)) for i in range(DRAWS)]).alias("more"))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.transform("more", lambda words, i: F.struct(
        F.abs(words - missing).alias("off"), i.alias("i"))))["i"]
    return known.join(more, F.col("_of").eqNullSafe(F.col("source"))).select(
        "source", "source_size", "target", "rate", (best + seed).alias("draw"))


def repetition_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                    max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """The documents with how often each enters the mix.

    A source's repetition rate is its target over its size. Each document is taken
    ``floor(rate)`` times, and once more with the remaining fraction as probability; the draw is
    a hash of a seed, the document's id and its text, so reruns and retried tasks agree. Of some
    draws each source uses the one that meets its target best, which matters to small sources.
    Adds size (words), source_size, target and copies; columns of these names are replaced.
    An empty or null text has size 0. Rows equal in id and text are drawn alike.
    """
    added = ("size", "source_size", "target", "copies")
    kept = docs.drop(*added)
    key = F.xxhash64("doc_id", "text")
    sizes = materialize(kept.select("source", word_count(F.col("text")).alias("size"),
                                    key.alias("key")))
    rates = materialize(nearest_draws(sizes, source_targets(sizes, weights, max_repeats), seed))
    names = rates.select(F.col("source").alias("_mix_source"), "source_size", "target",
                         F.col("rate").alias("_mix_rate"), F.col("draw").alias("_mix_draw"))
    joined = kept.withColumn("size", word_count(F.col("text"))).join(
        broadcast_if_small(names, 256), F.col("source").eqNullSafe(F.col("_mix_source")))
    again = _drawn(F.col("_mix_draw"), key, F.col("_mix_rate")).cast("long")
    copies = F.least(F.floor("_mix_rate") + again, F.lit(max_repeats).cast("long"))
    return joined.withColumn("copies", copies).select(*kept.columns, *added)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as many times as :func:`repetition_plan` says."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    plan = repetition_plan(rows, weights, max_repeats, seed).where("copies > 0")
    return plan.select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its size, its source's size and target, and words taken."""
    plan = repetition_plan(read(spark, folder, "documents", "doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))
