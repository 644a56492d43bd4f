"""Find benchmark passages in training documents by winnowed n-gram fingerprints.

Both sides are cut into words and hashed in short runs. Of each window of consecutive runs only
the least hash is kept, so every shared passage of ``SPAN`` words leaves at least one common
fingerprint. Where fingerprints meet, the words around them are compared in full, which extends
the hit to all shared windows there. Everything stays in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import bound, broadcast_if_small, read
from tablework.session import materialize

# What separates words, after lower-casing A to Z: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPAN = 10
RUN = 5
_PLACE_BITS = 28
_PLACE = (1 << _PLACE_BITS) - 1


def words_of(text: Column) -> Column:
    """The lower-cased words of a text; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _places(count: Column, size: int) -> Column:
    """0-based starts of runs of ``size`` items among ``count``; none if there are fewer."""
    return F.when(count >= size, F.sequence(F.lit(0), (count - size).cast("int"))).otherwise(
        F.array().cast("array<int>"))


def _packed_runs(hashes: Column, size: int) -> Column:
    """Hash of each run of ``size`` words in the high bits, its place in the low ones."""
    def run(place: Column) -> Column:
        parts = [F.get(hashes, place + i) for i in range(size)]
        return F.xxhash64(*parts).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("long"))

    return F.transform(_places(F.size(hashes), size), run)


def _contexts(words: Column, runs: Column, span: int, run: int) -> Column:
    """The kept fingerprints with the words that a span around each one can reach.

    Items are read one by one: slicing an array copies all of it, which long texts would pay for
    at every word.
    """
    width = span - run + 1
    kept = runs if width == 1 else F.array_distinct(F.transform(
        _places(F.size(runs), width), lambda i: F.least(*[F.get(runs, i + j)
                                                          for j in range(width)])))

    def context(packed: Column) -> Column:
        place = packed.bitwiseAND(F.lit(_PLACE)).cast("int")
        reach = [F.get(words, place + j) for j in range(run - span, span)]
        return F.struct(F.shiftright(packed, _PLACE_BITS).alias("print"),
                        F.greatest(place - (width - 1), F.lit(0)).alias("first"),
                        F.concat_ws(" ", *reach).alias("around"), F.lit(span).alias("span"))

    return F.transform(kept, context)


def _marked_words(text: Column, spans: list[int]) -> Column:
    """Number of words of a text and its kept fingerprints for each span length."""
    def prints(words: Column, hashes: Column) -> Column:
        found = []
        for span in spans:
            run = RUN if span == SPAN else span
            found.append(bound(_packed_runs(hashes, run),
                               lambda runs: _contexts(words, runs, span, run)))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        (F.concat(*found) if len(found) > 1 else found[0]).alias("prints"))

    return bound(words_of(text), lambda words: bound(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: prints(words, hashes)))


def _window(words: Column, place: Column, span: Column) -> Column:
    return F.array_join(F.slice(words, place + 1, span), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """The distinct windows of the items: span, window and the ids of the items that have it.

    A window is ``SPAN`` consecutive words; an item of fewer words, but not none, is one window.
    """
    words = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    span = F.least(F.size("words"), F.lit(SPAN))
    places = F.explode(F.sequence(F.lit(0), F.size("words") - span))
    return (words.select("item", "words", span.alias("span"), places.alias("place"))
            .groupBy("span", _window(F.col("words"), F.col("place"), F.col("span")).alias("window"))
            .agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a window of the benchmark.

    Each input row gives one row: doc_id, mark (hash of the text), n_words, n_hit, n_items (items
    with a window in the text), items (their ids, sorted as text) and contaminated. A null text
    has no words; an empty benchmark hits nothing.
    """
    windows = materialize(benchmark_windows(benchmark))
    spans = [r[0] for r in windows.select("span").distinct().collect()] or [SPAN]
    prints = materialize(
        benchmark.select(_marked_words(F.col("text"), spans).alias("m"))
        .select(F.explode("m.prints.print").alias("known")).distinct())
    windows = broadcast_if_small(windows.select(
        F.col("window").alias("known_window"), "items"), F.octet_length("known_window")
        + F.octet_length(F.array_join("items", "")) + 32 * F.size("items") + 64)
    prints = broadcast_if_small(prints, 16)
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("mark"), "text")
    marked = keyed.select("doc_id", "mark", _marked_words(F.col("text"), sorted(spans))
                          .alias("m")).select("doc_id", "mark", "m.*")
    # Each row is also sent once without a fingerprint, so that clean documents stay.
    sent = marked.select("doc_id", "mark", "n_words", F.explode_outer(F.concat(
        F.array(F.lit(None)), F.col("prints"))).alias("p")).select(
        "doc_id", "mark", "n_words", "p.*")
    met = sent.join(prints, F.col("print") == F.col("known"), "left").where(
        "print IS NULL OR known IS NOT NULL")
    around = met.withColumn("around", F.split("around", " ")).withColumn("place", F.explode_outer(
        F.sequence(F.lit(0), F.size("around") - F.col("span"))))
    hits = (around.withColumn("window", _window(F.col("around"), F.col("place"), F.col("span")))
            .join(windows, F.col("window") == F.col("known_window"), "left")
            .where("print IS NULL OR known_window IS NOT NULL"))
    found = hits.groupBy("doc_id", "mark", "n_words").agg(
        F.count_if(F.col("print").isNull()).alias("rows"),
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct(
            (F.col("first") + F.col("place")).alias("start"), "span"))).alias("hit"),
        F.collect_set("items").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hit", lambda h: F.sequence(
        h["start"], h["start"] + h["span"] - 1))))
    return found.select(
        "doc_id", "mark", "n_words", F.size(covered).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int")))).select(
        "doc_id", "mark", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        "items", (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    found = materialize(find_contamination(docs, benchmark).where("contaminated")
                        .select(F.col("doc_id").alias("_doc_id"), F.col("mark").alias("_mark"))
                        .distinct())
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    return docs.join(broadcast_if_small(found, 32), F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                     & (mark == F.col("_mark")), "left_anti")


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in each document of the corpus."""
    found = find_contamination(read(spark, folder, "documents", "doc_id", "text"),
                               read(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
