"""Similarity digests of whole texts from their statistically improbable features.

A feature is a window of ``WINDOW`` bytes. Its rank is the rarity of its entropy in the corpus.
A window that is the best ranked one in enough of its neighbourhoods is selected; selected
windows go, in order, into a chain of Bloom filters. A short text has hardly any such window, so
all its windows of ``SMALL`` bytes are added. Two digests are alike as far as their filters share
more bits than chance would give them.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablework.llm.common import mixed, text_pieces

WINDOW = 64
# Texts under SHORT bytes also have each window of SMALL bytes as a feature.
SHORT, SMALL = 256, 4
NEIGHBOURS = 64
POPULAR = 16
LEVELS = 1000
FILTER_BITS, FILTER_BYTES = 2048, 256
FILTER_FEATURES = 128
BITS_PER_FEATURE = 5
# c * log2(c) in fixed point for the c equal bytes of a window, so that sums are exact.
_SCALE = 1 << 16
_TERMS = np.array([0] + [round(c * math.log2(c) * _SCALE) for c in range(1, WINDOW + 1)], np.int64)
_GROWTH = np.diff(_TERMS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy, from 0 to LEVELS, of the bytes of each window of ``WINDOW`` bytes.

    Sliding by one byte changes the count of one leaving and one entering value; both counts
    come from comparing the data with itself at each distance below the window's length.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        before[distance:] += equal
        after[:-distance] += equal
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    change = _GROWTH[before[WINDOW:]] - _GROWTH[after[:len(data) - WINDOW]]
    total = first + np.concatenate([[0], np.cumsum(change)])
    entropy = math.log2(WINDOW) - total / (_SCALE * WINDOW)
    return (entropy * (LEVELS / math.log2(WINDOW)) + 1e-6).astype(np.int64)


def _whole(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, and the text of each."""
    lengths = np.maximum(np.diff(rows) - WINDOW + 1, 0)
    row = np.repeat(np.arange(len(lengths)), lengths)
    return np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + rows[row], row


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how rare it is among all windows of all texts, rarest first.

    Levels under a tenth of the maximum, which padding and rulers have, come last.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, data, rows in text_pieces(batch.column(0)):
                starts, _ = _whole(rows, len(data))
                total += np.bincount(entropy_levels(data)[starts], minlength=LEVELS + 1)
        level = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(total[level])], ["level", "n"])

    found = (docs.select("text").mapInArrow(count, "level long, n long")
             .groupBy("level").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(LEVELS + 1, np.int64)
    counts[found["level"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    plain = np.arange(LEVELS + 1) < LEVELS // 10
    ranks = np.empty(LEVELS + 1, np.int64)
    ranks[np.lexsort((np.arange(LEVELS + 1), counts, plain))] = np.arange(LEVELS + 1)
    return ranks


def _selected(data: np.ndarray, rows: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and texts of the selected windows: those that are the leftmost best of at least
    POPULAR neighbourhoods, and each text's best one."""
    starts, row = _whole(rows, len(data))
    if not len(starts):
        return starts, row
    # Texts are set apart by a gap, so that no neighbourhood sees the next text.
    place = np.arange(len(starts)) + row * NEIGHBOURS
    best = np.full(place[-1] + NEIGHBOURS + 1, np.iinfo(np.int64).max)
    best[place] = ranks[entropy_levels(data)[starts]] << 40 | np.arange(len(starts))
    own = best[place]
    step = 1
    while step < NEIGHBOURS:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    winner = best[place] & ((1 << 40) - 1)
    votes = np.bincount(winner, minlength=len(starts))
    votes[np.minimum.reduceat(own, np.flatnonzero(np.diff(row, prepend=-1)))
          & ((1 << 40) - 1)] = POPULAR
    chosen = np.flatnonzero(votes >= POPULAR)
    return starts[chosen], row[chosen]


def _small_windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of SMALL bytes in the short texts, padded to WINDOW, and the text of each."""
    lengths = np.diff(rows)
    count = np.where(lengths < SHORT, np.maximum(lengths - SMALL + 1, np.minimum(lengths, 1)), 0)
    row = np.repeat(np.arange(len(lengths)), count)
    starts = rows[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
    padded = np.zeros((len(row), WINDOW), np.uint8)
    for i in range(SMALL):
        inside = starts + i < rows[row + 1]
        padded[inside, i] = data[starts[inside] + i]
    return padded, row


def digests(column: pa.Array, ranks: np.ndarray) -> list[str]:
    """The digest of each text: its chain of Bloom filters in base 64; empty for no text.

    A text shorter than the smallest window is one feature by itself.
    """
    out: list[str] = []
    for _, data, rows in text_pieces(column):
        starts, row = _selected(data, rows, ranks)
        windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[starts] if len(
            starts) else np.zeros((0, WINDOW), np.uint8)
        lengths = np.diff(rows)
        small, short = _small_windows(data, rows)
        words = np.ascontiguousarray(np.concatenate([windows, small])).view(np.uint64)
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        row = row[order]
        value = np.zeros(len(row), np.uint64)
        for i in range(words.shape[1]):
            value = mixed(value * np.uint64(31) + words[order, i])
        features = np.bincount(row, minlength=len(lengths))
        number = np.arange(len(row)) - (np.cumsum(features) - features)[row]
        filters = -(-features // FILTER_FEATURES)
        first = np.cumsum(filters) - filters
        bits = np.zeros(int(filters.sum()) * FILTER_BITS, bool)
        chain = (first[row] + number // FILTER_FEATURES) * FILTER_BITS
        for i in range(BITS_PER_FEATURE):
            bits[chain + (value >> np.uint64(11 * i) & np.uint64(FILTER_BITS - 1)).astype(int)] = True
        packed = np.packbits(bits).tobytes()
        out += [base64.b64encode(packed[a * FILTER_BYTES:(a + n) * FILTER_BYTES]).decode()
                for a, n in zip(first.tolist(), filters.tolist())]
    return out


def digest_column(text: Column, ranks: np.ndarray) -> Column:
    """Column expression for the digest of a text column; null is read as the empty text."""
    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(digests(texts, ranks), pa.string())

    return digest(text)


def _filters(digest: str) -> list[tuple[int, int]]:
    data = base64.b64decode(digest)
    values = [int.from_bytes(data[i:i + FILTER_BYTES]) for i in range(0, len(data), FILTER_BYTES)]
    return [(v, v.bit_count()) for v in values]


def digest_likeness(one: str, other: str) -> float:
    """Likeness of two digests from 0 to 1; 1 for equal ones.

    Each filter of the shorter chain counts with its best match in the longer one, weighted by
    its bits. A match is the shared bits beyond those expected by chance, as a part of the most
    that the two filters could share. The best of many filters has more bits in common by chance.
    """
    if one == other:
        return 1.0
    few, many = sorted((_filters(one), _filters(other)), key=lambda f: (len(f), f))
    if not few:
        return 0.0
    luck = math.sqrt(2 * math.log(len(many)))
    score = weight = 0.0
    for a, n in few:
        best = 0.0
        for b, m in many:
            chance = n * m / FILTER_BITS
            chance += luck * math.sqrt(chance * (1 - n / FILTER_BITS) * (1 - m / FILTER_BITS))
            most = min(n, m)
            if most > chance:
                best = max(best, ((a & b).bit_count() - chance) / (most - chance))
        score += n * best
        weight += n
    return score / weight


def likeness(one: str, other: str) -> Column:
    """Column expression for :func:`digest_likeness` of two digest columns."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([digest_likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return compare(one, other)
