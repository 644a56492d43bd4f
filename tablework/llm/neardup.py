"""Find documents whose sets of word n-grams are nearly equal.

Copies, that is texts of equal words, are merged first. MinHash signatures of the different texts
are cut into bands, and texts that agree in a band are compared on their full n-gram sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import (SECOND_BASE, WORD_BASE, broadcast_if_small, mixed, read,
                                  run_hashes, text_pieces, word_hashes, word_spans)
from tablework.llm.components import connected_components
from tablework.session import materialize

NGRAM = 5
MOST_HASHES = 256
# Texts compared with each other in one task; larger groups are split into pairs of chunks.
CHUNK = 256


def band_shape(threshold: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows per band that find a pair at the threshold with the target recall.

    A pair of similarity s agrees in one of b bands of r rows with chance 1 - (1 - s**r)**b. The
    most rows that the number of hashes allows give the fewest needless comparisons.
    """
    shape = None
    for rows in range(1, most_hashes + 1):
        agree = threshold ** rows
        if agree < 1e-12:
            break
        bands = 1 if agree == 1 else math.log(1 - recall) / math.log1p(-agree)
        if math.ceil(min(bands, most_hashes + 1)) * rows <= most_hashes:
            shape = math.ceil(bands), rows
    if shape is None:
        raise ValueError("more hashes are needed for this threshold and recall")
    return shape


def _grams(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray,
                                                        np.ndarray]:
    """Word hashes, their offsets by text, n-gram hashes and their offsets by text.

    A text with fewer words than an n-gram has one n-gram of all its words.
    """
    starts, ends, offsets = word_spans(data, rows)
    words = word_hashes(data, starts, ends)
    size = np.diff(offsets)
    count = np.where(size > 0, np.maximum(size - NGRAM + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(count)), count)
    first = np.arange(len(row)) - at[row] + offsets[row]
    last = np.minimum(first + NGRAM, offsets[row + 1])
    return words, offsets, mixed(run_hashes(words, first, last, WORD_BASE)), at


def signatures(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """Identity and band hashes of each text: doc_id, mark, node, head, bands.

    ``node`` identifies the sequence of words (128 bits), ``head`` is its first half.
    """
    draw = np.random.default_rng(7)
    factor = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, data, cuts in text_pieces(batch.column("text")):
                words, offsets, grams, at = _grams(data, cuts)
                node = np.stack([
                    mixed(run_hashes(words, offsets[:-1], offsets[1:], base) + np.uint64(base % 97))
                    for base in (WORD_BASE, SECOND_BASE)], axis=1)
                found = np.zeros((len(cuts) - 1, bands), np.uint64)
                full = np.flatnonzero(np.diff(at))
                for band in range(bands if len(full) else 0):
                    value = np.full(len(full), band + 1, np.uint64)
                    for a in factor[band * rows:(band + 1) * rows]:
                        value = mixed(value + np.minimum.reduceat(grams * a, at[full]))
                    found[full, band] = value
                empty = np.flatnonzero(np.diff(at) == 0)
                counts = np.full(len(cuts) - 1, bands)
                counts[empty] = 0
                held = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                    pa.array(found[counts > 0].ravel().view(np.int64)))
                own = batch.slice(top, len(cuts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), own.column("mark"),
                     pa.array([n.tobytes() for n in node], pa.binary()),
                     pa.array(node[:, 0].copy().view(np.int64)), held],
                    ["doc_id", "mark", "node", "head", "bands"])

    return texts.select("doc_id", "mark", "text").mapInArrow(
        sign, f"doc_id {kind}, mark long, node binary, head long, bands array<long>")


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which n-gram sets have at least the threshold's Jaccard similarity."""
    size = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), size.astype(int))
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = np.cumsum(shared) - 1
    kept = shared[gram]
    owner, gram = owner[kept], column[gram[kept]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(gram, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], gram[a:b] - low] = 1
        common += part @ part.T
    union = size[:, None] + size[None, :] - common
    return common >= threshold * union - 1e-9


def verified_links(groups: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each (hub, low, high) group on their full n-gram sets.

    A pair that meets in several groups counts only in that of its least common hub. Returns for
    each text of a group how many documents it is linked to there, and the least text that it
    hangs together with: node, other, links. Pairs never leave the task.
    """
    def check(rows: pa.Table) -> Iterator[dict]:
        hub, low, high = (rows.column(c)[0].as_py() for c in ("hub", "low", "high"))
        nodes = rows.column("node").to_pylist()
        hubs = [set(h) for h in rows.column("hubs").to_pylist()]
        side = rows.column("chunk").to_numpy()
        copies = rows.column("copies").to_numpy()
        sets = []
        for _, data, cuts in text_pieces(rows.column("text")):
            _, _, grams, at = _grams(data, cuts)
            sets += [np.unique(grams[a:b]) for a, b in zip(at[:-1], at[1:])]
        alike = _similar(sets, threshold)
        np.fill_diagonal(alike, False)
        if low != high:
            alike &= side[:, None] != side[None, :]
        several = [i for i, h in enumerate(hubs) if len(h) > 1]
        for n, i in enumerate(several):
            for j in several[n + 1:]:
                if alike[i, j] and min(hubs[i] & hubs[j]) != hub:
                    alike[i, j] = alike[j, i] = False
        links = alike @ copies
        root = np.arange(len(nodes))
        for i in range(len(nodes)):
            if root[i] != i or not links[i]:
                continue
            reached, edge = np.zeros(len(nodes), bool), np.zeros(len(nodes), bool)
            edge[i] = True
            while edge.any():
                reached |= edge
                edge = alike[edge].any(axis=0) & ~reached
            root[reached] = i
        for i in np.flatnonzero(links):
            yield {"node": nodes[i], "other": nodes[root[i]], "links": int(links[i])}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("other", pa.binary()), ("links", pa.int64())])
        waiting: pa.Table | None = None
        for batch in [*batches, None]:
            if batch is not None:
                rows = pa.Table.from_batches([batch])
                waiting = pa.concat_tables([waiting, rows]) if waiting is not None else rows
            if waiting is None or not len(waiting):
                continue
            keys = np.stack([waiting.column(c).to_numpy() for c in ("hub", "low", "high")])
            cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            ends = [*cuts.tolist(), *([len(waiting)] if batch is None else [])]
            found, start = [], 0
            for end in ends:
                if end - start > 1:
                    found += check(waiting.slice(start, end - start).combine_chunks())
                start = end
            waiting = waiting.slice(start)
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    return (groups.repartition("hub", "low", "high").sortWithinPartitions("hub", "low", "high")
            .mapInArrow(compare, "node binary, other binary, links long"))


def similar_documents(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995) -> DataFrame:
    """Class and number of links of each document under n-gram Jaccard similarity.

    Two documents are linked if their sets of five-word n-grams, words as separated by ASCII
    white space, have at least ``threshold`` similarity; linked documents share a class. Pairs at
    the threshold are found with probability ``recall``, closer ones with more. Texts of equal
    words are copies, texts without words (null too) copies of each other. Each input row gives
    one row: doc_id, mark (hash of the text), class_id (the class' least id), n_links (other
    documents linked to it, copies included) and first (whether its text stands for the class).
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    signed = materialize(signatures(texts, *band_shape(threshold, recall)))
    nodes = materialize(signed.groupBy("node").agg(
        F.first("head").alias("head"), F.min(F.struct("doc_id", "mark")).alias("own"),
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"),
        F.first("bands").alias("bands")))
    banded = nodes.select("head", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("head").alias("hub"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n"))
    members = materialize(banded.join(hubs, "band").groupBy("head")
                          .agg(F.collect_set("hub").alias("hubs"))
                          .join(nodes.drop("bands"), "head"))
    # Only the few large groups have several chunks, so no group's rows meet in one task here.
    sizes = materialize(members.select(F.explode("hubs").alias("hub")).groupBy("hub")
                        .agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
                        .where("chunks > 1"))
    placed = members.select("*", F.explode("hubs").alias("hub")).join(
        broadcast_if_small(sizes, 16), "hub", "left").withColumn(
        "chunks", F.coalesce("chunks", F.lit(1))).select(
        "hub", "hubs", "node", "copies", F.col("own.doc_id").alias("_id"),
        F.col("own.mark").alias("_mark"),
        F.pmod(F.xxhash64("head"), F.col("chunks")).cast("int").alias("chunk"), "chunks")
    spread = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    groups = spread.groupBy("_id", "_mark").agg(F.collect_list(F.struct(
        "hub", F.least("chunk", "with").alias("low"), F.greatest("chunk", "with").alias("high"),
        "chunk")).alias("places"), F.first("hubs").alias("hubs"), F.first("node").alias("node"),
        F.first("copies").alias("copies"))
    with_text = texts.join(
        broadcast_if_small(materialize(groups), F.size("places") * 40 + F.size("hubs") * 8 + 64),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark"))).select(
        F.explode("places").alias("p"), "hubs", "node", "copies", "text").select(
        "p.*", "hubs", "node", "copies", "text")
    links = materialize(verified_links(with_text, threshold))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classed = (nodes.drop("bands", "head").join(counts, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    classes = classed.groupBy("root").agg(F.min("least_id").alias("class_id"),
                                          F.min("own").alias("lead"))
    known = classed.join(classes, "root").select(
        "node", "class_id", "lead",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "mark", "node").join(known, "node").select(
        "doc_id", "mark", "class_id", "n_links",
        F.struct("doc_id", "mark").eqNullSafe(F.col("lead")).alias("first"))


def without_near_copies(docs: DataFrame, threshold: float = 0.8,
                        recall: float = 0.995) -> DataFrame:
    """The documents, with all their columns, without the near copies of a document kept.

    Of each class of :func:`similar_documents` the text with the least id stays, in one row.
    """
    kept = materialize(similar_documents(docs, threshold, recall).where("first")
                       .groupBy("doc_id", "mark").agg(F.count(F.lit(1)).alias("rows"))
                       .toDF("_doc_id", "_mark", "_rows"))
    mark = F.xxhash64(F.coalesce("text", F.lit("")))
    left = docs.join(broadcast_if_small(kept, 32), F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                     & (mark == F.col("_mark")), "inner")
    if not kept.where("_rows > 1").isEmpty():
        left = left.dropDuplicates(["_doc_id", "_mark"])
    return left.select(*[docs[c] for c in docs.columns])


def corpus_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of each document of the corpus."""
    return similar_documents(read(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "class_id", "n_links")
