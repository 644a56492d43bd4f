"""Judge documents by a table of limits on their length, symbols, stop words and lines.

Each rule names a count, optionally another count that it is a share of, and the least and most
allowed. The whole table becomes one projection of built-in functions: a document is read once and
no row leaves its partition. Limits are whole numbers (percent for shares), so that a document at
a limit is judged alike everywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import bound, read

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
IN_WORDS = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
# Length in words of the windows whose repeats within a text are counted.
REPEAT_SPAN = 8
# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to a in is it that for on with as was at by be this are or an "
    "der die das und in zu den von mit ist nicht ein eine auf für im dem sich des auch "
    "le la les de des et un une du en est que qui dans pour pas sur par au avec "
    "el la los las de y en un una que se no por con para del es su lo como").split()


class Rule(NamedTuple):
    """Limits on the count ``part``; with ``whole``, on ``part`` in percent of ``whole``.

    A limit that is None doesn't apply. A share of nothing keeps every limit.
    """

    name: str
    part: str
    whole: str | None = None
    least: int | None = None
    most: int | None = None


RULES = (
    Rule("few_words", "n_words", least=20),
    Rule("repeated_words", "n_repeat_words", "n_words", most=30),
    Rule("short_words", "word_chars", "n_words", least=200),
    Rule("long_words", "word_chars", "n_words", most=1500),
    Rule("symbols", "n_symbols", "n_words", most=10),
    Rule("few_stop_words", "n_stop_words", "n_words", least=5),
    Rule("capital_words", "n_capital_words", "n_words", most=30),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=30),
)


def _repeated_words(words: Column) -> Column:
    """Number of words in windows of ``REPEAT_SPAN`` words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        # Equal windows stand next to each other once sorted by hash.
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(
            h.alias("hash"), i.alias("place"))))
        again = bound(ordered, lambda o: F.filter(o, lambda w, i: w["hash"].eqNullSafe(
            F.get(o, i - 1)["hash"]) | w["hash"].eqNullSafe(F.get(o, i + 1)["hash"])))
        places = F.sort_array(F.transform(again, lambda w: w["place"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("count"), F.lit(0).alias("end")),
            lambda sum_, place: F.struct(
                (sum_["count"] + place + REPEAT_SPAN - F.greatest(sum_["end"], place))
                .alias("count"), (place + REPEAT_SPAN).alias("end")),
            lambda sum_: sum_["count"])

    def count(hashes: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(hashes) - REPEAT_SPAN),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(REPEAT_SPAN)]))
        return F.when(F.size(hashes) < REPEAT_SPAN, 0).otherwise(bound(
            windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
            .otherwise(covered(w))))

    return bound(F.transform(words, lambda w: F.xxhash64(w)), count)


def measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """The counts that rules may name, as one struct of longs; a null text counts as empty.

    Words are separated by ASCII white space. Lines count only if they hold a word; a repeated
    line equals an earlier one. A stop word may have punctuation around it. A capital word has
    two letters or more, all of them capital.
    """
    text = F.coalesce(text, F.lit(""))

    def lines_of(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    def counts(words: Column) -> Column:
        stops = F.filter(words, lambda w: F.lower(F.btrim(w, F.lit(".,;:!?\"'()")))
                         .isin(list(stop_words)))
        capitals = F.filter(words, lambda w: (F.lower(w) != w) & (F.upper(w) == w)
                            & w.rlike(r"\p{Lu}.*\p{Lu}"))
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(IN_WORDS))
        found = bound(lines, lines_of)
        characters = F.aggregate(words, F.lit(0), lambda sum_, w: sum_ + F.length(w))
        named = {"n_words": F.size(words), "word_chars": characters,
                 "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
                 "n_lines": found["n_lines"], "n_dup_lines": found["n_dup_lines"],
                 "n_repeat_words": _repeated_words(words),
                 "n_stop_words": F.size(stops), "n_capital_words": F.size(capitals)}
        return F.struct(*[value.cast("long").alias(name) for name, value in named.items()])

    return bound(F.array_remove(F.split(text, BETWEEN_WORDS), ""), counts)


def failed_rules(counts: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that the counts break, in the order of the table."""
    broken = []
    for rule in rules:
        part = counts[rule.part]
        whole = F.lit(1)
        if rule.whole:
            part, whole = part * 100, counts[rule.whole]
        out = F.lit(False)
        if rule.least is not None:
            out = out | (part < whole * rule.least)
        if rule.most is not None:
            out = out | (part > whole * rule.most)
        broken.append(F.when(out, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES,
          stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Counts and broken rules of each document: doc_id, counts (struct), failed, kept.

    Every input row gives one row, repeated rows and null ids too. A null, empty or blank text
    has no words and breaks whatever rule asks for some. Other columns are not looked at, so
    their names don't matter; an empty table gives an empty result.
    """
    counted = docs.select("doc_id", measures(F.col("text"), stop_words).alias("counts"))
    return counted.select("doc_id", "counts", failed_rules(F.col("counts"), rules)
                          .alias("failed")).withColumn("kept", F.size("failed") == 0)


def corpus_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of each document of the corpus."""
    judged = judge(read(spark, folder, "documents", "doc_id", "text"))
    basic = F.arrays_overlap("failed", F.array(F.lit("few_words"), F.lit("repeated_words")))
    return judged.select("doc_id", *[F.col(f"counts.{name}") for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        basic.alias("base_failed"), "kept", "failed")
