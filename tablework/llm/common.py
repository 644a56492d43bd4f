"""Helpers shared by the text jobs: table access, size-checked broadcasts and word hashing.

Word hashing works on the raw UTF-8 buffers of Arrow string columns, so no Python string is
made per word. Hashes are polynomials modulo 2**64 over random byte values, taken from prefix
sums, which makes the hash of any run of words a subtraction and a multiplication.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20
# Texts are hashed in pieces of about this many bytes; one longer text is a piece of its own.
PIECE_BYTES = 1 << 19


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Chosen columns of one table in a folder of Parquet tables."""
    table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return table.select(*columns) if columns else table


def broadcast_if_small(table: DataFrame, row_bytes: int | Column,
                       limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a computed table for broadcasting when its rows take at most ``limit`` bytes.

    Rows that hold lists or texts need their size as a column. A larger table is returned as it is
    and takes part in an ordinary shuffled join.
    """
    if isinstance(row_bytes, int):
        size = table.count() * row_bytes
    else:
        size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used.

    The optimizer may copy a column's expression into each place that reads it; inside a
    higher-order function that would mean once per array item.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into pieces: first row, bytes, and row offsets into the bytes.

    Null is read as the empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + PIECE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for ``i < size``; ``base`` is odd."""
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               base: int) -> np.ndarray:
    """Hash of each run ``values[start:end]``, independent of where the run stands."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


BYTE_BASE, WORD_BASE, SECOND_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))
# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte spans of the white-space separated words, and the word offsets of each row."""
    inside = ~IS_SPACE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    edges = rows[(rows < len(data))]
    joined = before[:-1].copy()
    joined[edges] = False
    starts = np.flatnonzero(inside & ~joined)
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[rows] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each word."""
    return mixed(run_hashes(BYTE_VALUES[data], starts, ends, BYTE_BASE))


def gram_hashes(words: np.ndarray, size: int, base: int = WORD_BASE) -> np.ndarray:
    """Hash of the ``size`` words from each position on; runs past a row's end included."""
    starts = np.arange(max(len(words) - size + 1, 0))
    return mixed(run_hashes(words, starts, starts + size, base))
