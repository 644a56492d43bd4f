"""Remove passages that repeat anywhere in the corpus, word for word.

A window is a run of ``length`` words. Windows are counted under their anchor: the run of
``ANCHOR_WORDS`` words in them with the least hash. Equal windows have equal anchors, so an
anchor's count is never below that of its windows. The first pass counts anchors in a count-min
sketch whose partition sketches are merged; the second one compares only windows whose anchor the
sketch holds to be repeated. The sketch never misses a repeat, it only lets some others through.

The sketch grows with the texts, so that few others pass at any size. While it is small, every task
gets all of it. Beyond that it stays a table in segments, and the anchors are sent to the segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import (SECOND_BASE, gram_hashes, mixed, read, run_hashes, text_pieces,
                                  word_hashes, word_spans)
from tablework.session import materialize

ANCHOR_WORDS = 16
# Bytes of text per cell of a sketch row, in which an anchor takes about 80 bytes.
CELL_BYTES = 20
# Cells of the largest sketch that every task gets: two rows of bits, 64 MB.
SHARED_CELLS = 1 << 28
SEGMENT = 1 << 16
# The sketch's second row takes its cells from the hash without this many low bits.
_SECOND_ROW = 24
# Windows or anchors that a task gathers before it compares them and passes them on.
GATHERED = 1 << 20
_PLACE_BITS = 28


def anchored_windows(data: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The windows of the texts in a piece.

    Returns word hashes, the word offset of each text, each window's first word, its text and
    the first word of its anchor, and the hashes of all anchor-sized runs.
    """
    starts, ends, offsets = word_spans(data, rows)
    words = word_hashes(data, starts, ends)
    grams = gram_hashes(words, ANCHOR_WORDS)
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + offsets[row]
    if not len(first):
        return words, offsets, first, row, first, grams
    # The high bits order the runs by hash, the low ones by place: the leftmost wins a tie.
    best = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(
        len(grams), dtype=np.uint64)
    span, step = length - ANCHOR_WORDS + 1, 1
    while 2 * step <= span:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    rest = span - step
    if rest:
        best = np.minimum(best[:-rest], best[rest:])
    anchor = (best[first] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    return words, offsets, first, row, anchor, grams


def sketch_cells(docs: DataFrame) -> int:
    """Cells of each row of the sketch, a power of two in proportion to the texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(SEGMENT, 1 << (size // CELL_BYTES).bit_length())


def _cells(hashes: np.ndarray, count: int) -> list[np.ndarray]:
    """The cell of each hash in the sketch's two rows."""
    mask = np.uint64(count - 1)
    return [(hashes & mask).astype(np.int64),
            (hashes >> np.uint64(_SECOND_ROW) & mask).astype(np.int64)]


def _blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of fixed-width values as a binary column."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _values(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column of fixed-width numbers, and how many each row has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset
                                                        + len(column) + 1]
    size = np.dtype(kind).itemsize
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return np.frombuffer(data.tobytes(), kind), np.diff(ends) // size


def anchor_sketch(docs: DataFrame, length: int, count: int) -> DataFrame:
    """Bits of the sketch cells counted at least twice, from all texts: segment and bits.

    A partition sends the cells it met, twice if it met them more than once, in segments; each
    segment is merged in one streaming group. The second row's segments follow those of the first.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate(gathered) if gathered else np.zeros(0, np.uint64)
            gathered.clear()
            for number, cells in enumerate(_cells(hashes, count)):
                cells.sort()
                third = np.zeros(len(cells), bool)
                third[2:] = cells[2:] == cells[:-2]
                cells = cells[~third]
                segment, counts = np.unique(cells // SEGMENT, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment + number * (count // SEGMENT)),
                     _blobs((cells % SEGMENT).astype(np.uint16), counts)], ["segment", "cells"])

        for batch in batches:
            for _, data, rows in text_pieces(batch.column(0)):
                _, _, _, _, anchor, grams = anchored_windows(data, rows, length)
                gathered.append(grams[np.unique(anchor)])
                if sum(map(len, gathered)) >= GATHERED:
                    yield from flush()
        yield from flush()

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SEGMENT, np.int64)
        for batch in batches:
            cells, _ = _values(batch.column("cells"), np.uint16)
            counts = np.minimum(counts + np.bincount(cells, minlength=SEGMENT), 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()]), pa.array([np.packbits(counts > 1).tobytes()])],
            ["segment", "bits"])

    return (docs.select("text").mapInArrow(partial, "segment long, cells binary")
            .groupBy("segment").applyInArrow(merge, "segment long, bits binary"))


def shared_sketch(sketch: DataFrame, count: int) -> np.ndarray:
    """The whole sketch as a bit table with two rows."""
    table = np.zeros((2 * count // SEGMENT, SEGMENT // 8), np.uint8)
    for row in sketch.toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(2, -1)


def _seen(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both rows of the sketch hold the hashes to be repeated."""
    found = np.ones(len(hashes), bool)
    for bits, cell in zip(table, _cells(hashes, 8 * table.shape[1])):
        found &= bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1 == 1
    return found


def with_likely_anchors(docs: DataFrame, sketch: DataFrame, length: int, count: int) -> DataFrame:
    """The texts that have anchors held to be repeated, with these as packed hashes in ``likely``.

    Each text's anchors are sent to the segments of the sketch. Anchors that a task meets in
    several texts are known to be repeated and aren't asked for, so common ones fill no segment.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes = [], []
            for top, data, offsets in text_pieces(batch.column("text")):
                _, _, _, row, anchor, grams = anchored_windows(data, offsets, length)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                rows.append(row[new] + top)
                hashes.append(grams[anchor[new]])
            if not rows:
                continue
            row, anchor = np.concatenate(rows), np.concatenate(hashes)
            _, back, often = np.unique(anchor, return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("mark").take(
                    pa.array(row)), pa.array(anchor.view(np.int64)), pa.array(often[back] > 1)],
                ["doc_id", "mark", "anchor", "known"])

    def held(anchors: DataFrame, shift: int, first: int) -> DataFrame:
        """The anchors whose cell in one row of the sketch was counted twice."""
        cell = F.shiftrightunsigned("anchor", shift).bitwiseAND(F.lit(count - 1))
        # Known anchors go anywhere, to a segment that doesn't exist.
        segment = F.when(F.col("known"), -1 - F.pmod(F.xxhash64("doc_id", "anchor"), F.lit(1 << 30))
                         ).otherwise(F.floor(cell / SEGMENT) + first)
        place = (cell % SEGMENT).cast("int")
        byte = F.conv(F.hex(F.substr("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
        hit = F.getbit(byte.cast("long"), 7 - place % 8) == 1
        asked = anchors.withColumn("segment", segment).join(sketch, "segment", "left")
        return asked.where(F.col("known") | hit).select("doc_id", "mark", "anchor", "known")

    anchors = docs.select("doc_id", "mark", "text").mapInArrow(
        list_anchors, f"doc_id {kind}, mark long, anchor long, known boolean")
    repeated = held(held(anchors, 0, 0), _SECOND_ROW, count // SEGMENT)
    likely = repeated.groupBy("doc_id", "mark").agg(F.collect_set("anchor").alias("likely")).toDF(
        "_doc_id", "_mark", "likely")
    return docs.join(likely, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                     & (F.col("mark") == F.col("_mark"))).drop("_doc_id", "_mark")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Where repeated windows start: columns doc_id, mark and starts (packed 32-bit word numbers).

    Each task compares the candidates it gathered among themselves first. It sends one of each
    different window to the task of its anchor, so a window that a large part of the corpus
    shares arrives there once per gathering, not once per document.
    """
    count = sketch_cells(docs)
    sketch, table = anchor_sketch(docs, length, count), None
    if count <= SHARED_CELLS:
        table = docs.sparkSession.sparkContext.broadcast(shared_sketch(sketch, count))
        texts = docs.select("doc_id", "mark", "text")
    else:
        texts = with_likely_anchors(docs, materialize(sketch), length, count)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, ...]] = []
        owners: list[pa.Array] = []
        marks: list[pa.Array] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if not gathered:
                return
            anchor, window, row, start, place = map(np.concatenate, zip(*gathered))
            owner, mark = pa.concat_arrays(owners), pa.concat_arrays(marks)
            order = np.lexsort((window, anchor))
            new = np.ones(len(order), bool)
            new[1:] = ((anchor[order][1:] != anchor[order][:-1])
                       | (window[order][1:] != window[order][:-1]))
            size = np.diff(np.append(np.flatnonzero(new), len(order)))
            again = np.zeros(len(order), bool)
            again[order] = np.repeat(size > 1, size)
            chosen = np.zeros(len(order), bool)
            chosen[order[new]] = True
            for settled, index in ((True, np.flatnonzero(again)), (False, np.flatnonzero(chosen))):
                if not len(index):
                    continue
                # Rows hold the windows of one text, and of one anchor if still to be compared.
                change = np.diff(row[index], prepend=-1) != 0
                if not settled:
                    change |= np.diff(place[index], prepend=-1) != 0
                runs = np.flatnonzero(change)
                counts = np.diff(np.append(runs, len(index)))
                own = pa.array(row[index][runs])
                to = mixed(row[index][runs] + 1) if settled else anchor[index][runs]
                none = np.zeros(len(runs), np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(to.view(np.int64)), owner.take(own), mark.take(own),
                    _blobs(start[index].astype(np.int32), counts),
                    _blobs(window[index], none if settled else counts),
                    _blobs(again[index].astype(np.uint8), none if settled else counts)],
                    ["place", "doc_id", "mark", "starts", "windows", "again"])
            for kept in (gathered, owners, marks):
                kept.clear()

        for batch in batches:
            base = sum(map(len, owners))
            owners.append(batch.column("doc_id"))
            marks.append(batch.column("mark"))
            for top, data, rows in text_pieces(batch.column("text")):
                words, offsets, first, row, anchor, grams = anchored_windows(data, rows, length)
                if table is not None:
                    likely = np.flatnonzero(_seen(table.value, grams)[anchor])
                else:
                    part = batch.column("likely").slice(top, len(rows) - 1)
                    known = np.repeat(np.arange(len(part)), pc.list_value_length(part).to_numpy())
                    known = mixed(part.flatten().to_numpy().view(np.uint64)) + known.astype(
                        np.uint64)
                    likely = np.flatnonzero(np.isin(mixed(grams)[anchor] + row.astype(np.uint64),
                                                    known))
                first, row, anchor = first[likely], row[likely], anchor[likely]
                gathered.append((grams[anchor],
                                 mixed(run_hashes(words, first, first + length, SECOND_BASE)),
                                 row + top + base, first - offsets[row], anchor))
            if sum(len(g[0]) for g in gathered) >= GATHERED:
                yield from flush()
        yield from flush()

    def settle(rows: pa.Table) -> pa.RecordBatch:
        """Keep the starts of windows that were settled before or that others also have."""
        rows = rows.combine_chunks().to_batches()[0]
        start, held = _values(rows.column("starts"), np.int32)
        window, open_ = _values(rows.column("windows"), np.uint64)
        again, _ = _values(rows.column("again"), np.uint8)
        keep = np.repeat(open_ == 0, held)
        anchor = np.repeat(rows.column("place").to_numpy(), open_)
        order = np.lexsort((window, anchor))
        new = np.ones(len(order), bool)
        new[1:] = ((anchor[order][1:] != anchor[order][:-1])
                   | (window[order][1:] != window[order][:-1]))
        size = np.diff(np.append(np.flatnonzero(new), len(order)))
        found = np.zeros(len(order), bool)
        found[order] = np.repeat(size > 1, size)
        keep[~keep] = found & (again == 0)
        row = np.repeat(np.arange(len(held)), held)[keep]
        counts = np.bincount(row, minlength=len(held))
        some = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id").take(pa.array(some)), rows.column("mark").take(pa.array(some)),
             _blobs(start[keep], counts[some])], ["doc_id", "mark", "starts"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Settle the sorted rows in slices that end where the place changes."""
        waiting: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            place = waiting.column("place").to_numpy()
            cut = int(np.searchsorted(place, place[-1])) if len(place) else 0
            if cut:
                yield settle(waiting.slice(0, cut))
                waiting = waiting.slice(cut)
        if waiting is not None and len(waiting):
            yield settle(waiting)

    sent = texts.mapInArrow(
        candidates, f"place long, doc_id {kind}, mark long, starts binary, windows binary, "
                    "again binary")
    return (sent.repartition("place").sortWithinPartitions("place")
            .mapInArrow(compare, f"doc_id {kind}, mark long, starts binary"))


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Cut every word that lies in a window of ``length`` words found elsewhere too.

    Words are separated by ASCII white space and compared as they are. Elsewhere includes the
    same text; all copies lose the passage, the first one too, as judged on the texts given.
    Each input row gives one row: doc_id, n_words, n_removed and text, the words left joined by
    single blanks. A null or empty text has no words. Rows equal in id and text repeat each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    found = (repeated_windows(texts, length).groupBy("doc_id", "mark")
             .agg(F.collect_list("starts").alias("starts"))
             .toDF("_doc_id", "_mark", "starts"))

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(text: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for value, blobs in zip(text, starts):
            words = value.encode().split()
            if blobs is None:
                out.append((len(words), 0, b" ".join(words).decode()))
                continue
            change = np.zeros(len(words) + 1, np.int64)
            first = np.unique(np.frombuffer(b"".join(blobs), np.int32))
            change[first] += 1
            change[first + length] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
            out.append((len(words), len(words) - len(kept),
                        b" ".join([words[i] for i in kept]).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "text"])

    joined = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                        & (F.col("mark") == F.col("_mark")), "left")
    return joined.select("doc_id", cut("text", "starts").alias("left")).select("doc_id", "left.*")


def corpus_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed per document of the corpus, and a checksum of the words left."""
    cleaned = remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2("text", 256).alias("kept_sha256"))
