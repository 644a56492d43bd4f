"""Find stretches of a text that repeat a few words over and over, and cut them to one round.

Periods are searched by octave: from ``2**k`` up to twice that. A long text is cut into tiles whose
length goes with the octave and which overlap by more than a shortest run, so that each tile can be
solved by itself on any machine. In a tile, boundaries stand every ``2**k`` words. How far the text
after a boundary agrees with itself one period on (the values of its Z-function) shows which period
holds there. Pieces of one run from neighbouring tiles overlap and are joined per text and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.llm.common import (broadcast_if_small, mixed, text_pieces, word_hashes, word_spans)
from tablework.session import materialize

# A run holds its period at least this many times, and has at least this many words.
ROUNDS, SHORTEST = 4, 6
# Words of the smallest tile; a text of up to this many words is solved where it is read.
TILE = 1 << 16


def _prime_factors(number: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= number:
        if number % factor == 0:
            found.append(factor)
            while number % factor == 0:
                number //= factor
        factor += 1
    return found + [number] * (number > 1)


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether no part of a run's period is a period of it too."""
    return not any(np.array_equal(words[start:start + period - part],
                                  words[start + part:start + period])
                   for part in (period // f for f in _prime_factors(period)))


def _extend(grams: list[np.ndarray], place: np.ndarray, period: np.ndarray, limit: np.ndarray,
            forward: bool) -> np.ndarray:
    """Move places on while the words there and one period later agree, up to a limit.

    ``grams[j]`` holds the hash of the ``2**j`` words from each place on, so steps can be halved.
    """
    place = place.copy()
    for j in range(len(grams) - 1, -1, -1):
        step = 1 << j
        while True:
            near = place if forward else place - step
            inside = (near + period + step <= limit) if forward else (near >= limit)
            at = np.flatnonzero(inside)
            at = at[grams[j][near[at]] == grams[j][near[at] + period[at]]]
            place[at] += step if forward else -step
            # Only the longest step can be taken more than once.
            if j < len(grams) - 1 or not len(at):
                break
    return place


def find_runs(words: np.ndarray, rows: np.ndarray, octaves: range) -> tuple[np.ndarray, ...]:
    """Runs in word hashes of several texts: text number, start in the text, length, period.

    ``rows`` holds the offsets of the texts. Only periods of the given octaves are searched.
    """
    sizes = np.diff(rows)
    last = int(sizes.max(initial=0)) // ROUNDS
    octaves = range(octaves.start, min(octaves.stop, last.bit_length()))
    grams = [words]
    found: list[tuple[int, int, int, int]] = []
    for k in range(octaves.stop):
        step = 1 << k
        below = grams[-1]
        grams.append(mixed(below[:-step] * np.uint64(0x9E3779B97F4A7C15) + below[step:]))
        if k < octaves.start:
            continue
        # The boundary before each word and the word itself are a period of this octave apart.
        blocks = np.zeros(-(-len(grams[-1]) // step) * step, np.uint64)
        blocks[:len(grams[-1])] = grams[-1]
        blocks = blocks.reshape(-1, step)
        line, column = np.nonzero(blocks[1:] == blocks[:-1, :1])
        boundary = line * step
        period = column + step
        text = np.searchsorted(rows, boundary, side="right") - 1
        held = boundary + period + 2 * step <= rows[text + 1]
        boundary, period, text = boundary[held], period[held], text[held]
        # Where two periods of an octave hold, both are multiples of a smaller one.
        alone = np.ones(len(boundary), bool)
        same = boundary[1:] == boundary[:-1]
        alone[1:] &= ~same
        alone[:-1] &= ~same
        boundary, period, text = boundary[alone], period[alone], text[alone]
        # Neighbouring boundaries with one period lie in one run.
        new = np.ones(len(boundary), bool)
        new[1:] = ((np.diff(boundary) != step) | (np.diff(period) != 0) | (np.diff(text) != 0))
        boundary, period, text = boundary[new], period[new], text[new]
        end = _extend(grams, boundary, period, rows[text + 1], True) + period
        start = _extend(grams, boundary, period, rows[text], False)
        long = np.flatnonzero(end - start >= np.maximum(SHORTEST, ROUNDS * period))
        for i in long.tolist():
            if _is_smallest(words, start[i], int(period[i])):
                found.append((text[i], start[i] - rows[text[i]], end[i] - start[i], period[i]))
    columns = np.array(sorted(set(found)), np.int64).reshape(-1, 4).T
    return tuple(columns)


def _tiles(size: int, tile: int) -> Iterator[tuple[range, int, int]]:
    """Octaves, first word and end of each tile of a text."""
    low = 0
    length = tile
    while low < (size // ROUNDS).bit_length():
        # Half a tile, which neighbours share, must hold a shortest run of the longest period.
        high = max((length // (4 * ROUNDS)).bit_length(), low + 1)
        for first in range(0, max(size - length // 2, 1), length // 2):
            yield range(low, high), first, min(first + length, size)
        low, length = high, 2 * length


def periodic_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """The runs of each text: doc_id, mark, start, length and period, one row per run.

    ``docs`` has doc_id, mark (hash of the text) and text. The number of the word where a run
    starts counts from 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "mark", "low", "high", "first", "words", "start", "length", "period"]
    schema = (f"doc_id {kind}, mark long, low int, high int, first long, words binary, start long, "
              "length long, period long")

    def pieces(ids: pa.Array, marks: pa.Array, first: np.ndarray,
               runs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        text, start, length, period = runs
        empty = [pa.nulls(len(text), t) for t in (pa.int32(), pa.int32(), pa.int64(), pa.binary())]
        owner = pa.array(text)
        return pa.RecordBatch.from_arrays(
            [ids.take(owner), marks.take(owner), *empty, pa.array(start + first[text]),
             pa.array(length), pa.array(period)], names)

    def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("doc_id"), batch.column("mark")
            for top, data, rows in text_pieces(batch.column("text")):
                starts, ends, offsets = word_spans(data, rows)
                words = word_hashes(data, starts, ends)
                sizes = np.diff(offsets)
                if sizes.max(initial=0) <= tile:
                    none = np.zeros(len(sizes), np.int64)
                    runs = find_runs(words, offsets, range(64))
                    yield pieces(ids.slice(top, len(sizes)), marks.slice(top, len(sizes)), none,
                                 runs)
                    continue
                for i, size in enumerate(sizes.tolist()):
                    own = words[offsets[i]:offsets[i + 1]]
                    for octaves, first, end in _tiles(size, tile):
                        one = pa.array([top + i])
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(one), marks.take(one), pa.array([octaves.start], pa.int32()),
                             pa.array([octaves.stop], pa.int32()), pa.array([first]),
                             pa.array([own[first:end].tobytes()], pa.binary()),
                             *[pa.nulls(1, pa.int64())] * 3], names)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch.column("words").is_null())
            for i in np.flatnonzero(batch.column("words").is_valid().to_numpy(False)).tolist():
                row = batch.slice(i, 1)
                low, high, first = (row.column(c)[0].as_py() for c in ("low", "high", "first"))
                words = np.frombuffer(row.column("words")[0].as_buffer(), np.uint64)
                yield pieces(row.column("doc_id"), row.column("mark"), np.array([first]),
                             find_runs(words, np.array([0, len(words)]), range(low, high)))

    sent = docs.select("doc_id", "mark", "text").mapInArrow(read_texts, schema)
    solved = sent.repartition("doc_id", "mark", "low", "first").mapInArrow(solve, schema)
    # Rows equal in id and text have equal runs; pieces of one run share at least its period.
    group = Window.partitionBy("doc_id", "mark", "period").orderBy("start", "length")
    before = F.max(F.col("start") + F.col("length")).over(
        group.rowsBetween(Window.unboundedPreceding, -1))
    joined = solved.select("doc_id", "mark", "start", "length", "period").withColumn(
        "_new", F.coalesce(before - F.col("start") < F.col("period"), F.lit(True)).cast("int"))
    return (joined.withColumn("_run", F.sum("_new").over(group.rowsBetween(
        Window.unboundedPreceding, 0))).groupBy("doc_id", "mark", "period", "_run").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
        .select("doc_id", "mark", "start", (F.col("end") - F.col("start")).alias("length"),
                "period"))


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Cut each run of a text to its first round: doc_id, runs and the text that is left.

    Words are separated by ASCII white space. A run is a longest stretch of words that repeats
    its smallest period at least four times and has six words or more; runs are given as start,
    period and length in words, in this order. Words left are joined by single blanks.

    Each input row gives one row, repeated rows and null ids too. A null or empty text has no
    words and no runs. Columns other than doc_id and text are not looked at.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    found = materialize(periodic_runs(texts, tile).groupBy("doc_id", "mark").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
        .toDF("_doc_id", "_mark", "runs"))
    found = broadcast_if_small(found, F.size("runs") * 24 + 48)

    @F.pandas_udf("string")
    def cut(text: pd.Series, bounds: pd.Series) -> pd.Series:
        out = []
        for value, spans in zip(text, bounds):
            words = value.encode().split()
            if spans is not None and len(spans):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, spans[0::2], 1)
                np.add.at(change, spans[1::2], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            out.append(b" ".join(words).decode())
        return pd.Series(out, dtype=object)

    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                        & (F.col("mark") == F.col("_mark")), "left")
    dropped = F.flatten(F.transform("runs", lambda r: F.array(
        r["start"] + r["period"], r["start"] + r["length"])))
    return joined.select(
        "doc_id", F.coalesce("runs", F.array().cast(found.schema["runs"].dataType)).alias("runs"),
        cut("text", dropped).alias("text"))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest run and checksums of runs and remaining text, per document."""
    collapsed = collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rounds"), r["start"], r["period"], r["length"])))
    ranked = collapsed.withColumn("best", best)
    return ranked.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
        "best.period", F.floor(1000 * F.col("best.length") / F.col("best.period"))
        .alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
