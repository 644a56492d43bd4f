"""Score documents for quality with boosted trees over statistics of their text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import (BYTE_BASE, BYTE_VALUES, mixed, read, run_hashes, text_pieces,
                                  word_hashes, word_spans)
from tablework.llm.trees import BoostedTrees, depth, fit_boosted_trees, flat_scores
from tablework.session import materialize

LEARNED_ROWS = 20_000
_BYTE = np.arange(256)
CLASSES = {
    "lower": (_BYTE >= 97) & (_BYTE <= 122), "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digit": (_BYTE >= 48) & (_BYTE <= 57), "beyond_ascii": _BYTE >= 128,
    "stop": np.isin(_BYTE, list(b".,;:")), "shout": np.isin(_BYTE, list(b"!?")),
    "symbol": np.isin(_BYTE, list(b"#$%&*@|<>{}[]\\/=+_~^`")), "line": _BYTE == 10,
}
FEATURES = ["log_bytes", "log_words", "word_length", "different_words", "different_lines",
            "line_words", *CLASSES]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text: sizes, repetition, and shares of byte classes."""
    parts = [np.zeros((0, len(FEATURES)))]
    for _, data, rows in text_pieces(column):
        size = np.diff(rows)
        starts, ends, offsets = word_spans(data, rows)
        words = np.diff(offsets)
        text = np.repeat(np.arange(len(size)), words)

        def different(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
            own = mixed(hashes ^ mixed(owner.astype(np.uint64) + np.uint64(1)))
            return np.bincount(owner[np.unique(own, return_index=True)[1]], minlength=len(size))

        breaks = np.flatnonzero(data == 10)
        heads = np.unique(np.concatenate([rows[:-1][size > 0], breaks + 1]))
        heads = heads[heads < len(data)]
        owner = np.searchsorted(rows, heads, side="right") - 1
        tails = np.minimum(np.append(heads[1:], len(data)), rows[owner + 1])
        lines = np.bincount(owner, minlength=len(size))
        unlike = different(run_hashes(BYTE_VALUES[data], heads, tails, BYTE_BASE), owner)
        some = np.maximum(size, 1)
        sums = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[rows])
                for kind in CLASSES.values()]
        parts.append(np.stack([
            np.log1p(size), np.log1p(words),
            np.bincount(text, ends - starts, minlength=len(size)) / np.maximum(words, 1),
            different(word_hashes(data, starts, ends), text) / np.maximum(words, 1),
            unlike / np.maximum(lines, 1), words / np.maximum(lines, 1),
            *[s / some for s in sums]], axis=1))
    return np.concatenate(parts)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: every third one by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame, most: int = LEARNED_ROWS) -> BoostedTrees:
    """Trees that tell good from bad texts, learnt from labelled documents.

    ``labels`` has doc_id and quality (0 or 1). At most about ``most`` labelled documents outside
    the held-out third are used, chosen by a hash of their id.
    """
    known = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
             .select("doc_id", "quality").where(~held_out(F.col("doc_id"))))
    part = most / max(known.count(), most)
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * 2.0 ** -53 < part)
    spread = ", ".join(f"{name} double" for name in FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), *map(pa.array, values.T.copy())], ["quality", *FEATURES])

    learned = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
               .select("text", F.col("quality").cast("int"))
               .mapInArrow(measure, f"quality int, {spread}"))
    return fit_boosted_trees(materialize(learned), FEATURES, "quality")


def quality_score(text: Column, model: BoostedTrees) -> Column:
    """Column expression: probability that a text is good, from the whole text alone.

    A null or empty text has zero statistics and the score that these give.
    """
    flat, steps = model.flattened(), max(depth(tree) for _, tree in model.trees)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(flat_scores(text_statistics(texts), flat, steps))

    return score(text)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose score is at least ``least``."""
    return docs.where(quality_score(F.col("text"), quality_model(docs, labels)) >= least)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document of the corpus, and whether it was kept from learning."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    model = quality_model(docs, read(spark, folder, "labels", "doc_id", "quality"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality_score(F.col("text"), model).alias("score")).withColumn(
                           "predicted", (F.col("score") >= 0.5).cast("int"))
