"""A hash tree over a dataset, with one subtree per source, and proofs for every record.

The tree is computed in sweeps over its node labels. Going forward, each node sends its digest to
its parent; the messages wait in a table that a shuffle sorts by the label of their receiver, which
serves as an external priority queue. Going back, each node sends its children the part of the
proof that they share. A sweep handles ``LEVELS`` levels of a block of nodes at once, so a task
holds at most ``BLOCK`` digests, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tablework.operators.relational import attach_groups, global_row_number
from tablework.session import materialize

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT ** LEVELS


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value with its length in bytes before it, or ``-`` for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _rise(digests: list[str], size: int) -> list[list[str]]:
    """The block's levels, lowest first, in a tree of ``size`` nodes at the lowest one."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + FANOUT]))
                       for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _siblings(level: list[str], place: int) -> tuple[str, str]:
    """What stands before and after a node among its parent's children."""
    first = place - place % FANOUT
    return "".join(level[first:place]), "".join(level[place + 1:first + FANOUT])


def _paths(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """For each parent of the lowest nodes: siblings of it and its ancestors, up to the root."""
    paths = [above]
    for level in reversed(levels[1:-1]):
        paths = [[*_siblings(level, i), *paths[i // FANOUT]] for i in range(len(level))]
    return paths


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The sorted rows of one block at a time, as lists by column."""
    waiting: dict[str, list] = {}
    for batch in batches:
        rows = batch.to_pydict()
        label = list(zip(rows["tree"], rows["block"]))
        first = 0
        for i in range(1, len(label) + 1):
            if i < len(label) and label[i] == label[first]:
                continue
            block = {name: values[first:i] for name, values in rows.items()}
            if waiting and (waiting["tree"][0], waiting["block"][0]) == label[first]:
                for name, values in block.items():
                    waiting[name] += values
            else:
                if waiting:
                    yield waiting
                waiting = block
            first = i
    if waiting:
        yield waiting


def _in_blocks(nodes: DataFrame) -> DataFrame:
    """Rows of ``tree`` and ``place``, sorted by the label of the block that receives them."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _forward(nodes: DataFrame) -> list[DataFrame]:
    """All layers of the trees, each ``LEVELS`` levels above the last; the last holds the tops."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            top = _rise(rows["digest"], rows["size"][0])[-1]
            yield pa.RecordBatch.from_pydict({
                "tree": rows["tree"][:1], "place": rows["block"][:1],
                "size": [-(-rows["size"][0] // BLOCK)], "digest": top})

    layers = [nodes]
    while len(layers) == 1 or (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        queue = layers[-1].select("tree", "place", "size", "digest",
                                  F.floor(F.col("place") / BLOCK).alias("block"))
        layers.append(materialize(_in_blocks(queue).mapInArrow(
            send, "tree long, place long, size long, digest string")))
    return layers


def _queue_back(layer: DataFrame, paths: DataFrame) -> DataFrame:
    """A layer's nodes, each block preceded by the message from the layer above."""
    below = layer.withColumn("block", F.floor(F.col("place") / BLOCK))
    message = paths.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long")
                           .alias("place"), "path", "subroot")
    return _in_blocks(below.unionByName(message, allowMissingColumns=True))


def _back(layers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Send the siblings on the way to the root from the tops down to the nodes of a layer."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            levels = _rise(rows["digest"][1:], rows["size"][1])
            shared = _paths(levels, rows["path"][0])
            own = [[*_siblings(levels[0], i), *shared[i // FANOUT]] if len(levels) > 1
                   else rows["path"][0] for i in range(len(levels[0]))]
            yield pa.RecordBatch.from_arrays([
                pa.array(rows["tree"][1:], pa.int64()), pa.array(rows["place"][1:], pa.int64()),
                pa.array(own, pa.list_(pa.string())),
                pa.array(rows["subroot"][:1] * len(own), pa.string())],
                ["tree", "place", "path", "subroot"])

    for layer in reversed(layers):
        paths = _queue_back(layer, paths).mapInArrow(
            send, "tree long, place long, path array<string>, subroot string")
    return paths


def audit(records: DataFrame) -> DataFrame:
    """Build the tree over the records and check what is found now against its root.

    ``records`` has doc_id, source, leaf (the digest that the manifest holds) and found (the digest
    of the record as it is now). A source's leaves stand in order of doc_id, then leaf. As long as
    a source has several nodes, every 16 become their digest; a lone leaf is its source's subroot
    itself. The subroots, by source, make up the root in the same way.

    Each row gives one row, repeated ones too: doc_id, leaf, subroot, root, proof_sha256 (of the
    siblings on the way to the root), folded_root (from found and these siblings) and verified.
    Null sources form a source, the first one; null ids come first. A record that isn't found (null)
    doesn't verify. Other columns are left out. No records give no rows.
    """
    id_type = records.schema["doc_id"].dataType
    known = materialize(records.select(
        "doc_id", "source", *[F.coalesce(c, F.lit("")).alias(c) for c in ("leaf", "found")]))
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    numbered = materialize(global_row_number(known, order, "_number", kind="long"))
    sources = numbered.groupBy("source").agg(F.min("_number").alias("first"),
                                             F.count(F.lit(1)).alias("size"))
    sources = materialize(global_row_number(sources, order[:1], "tree", kind="long"))
    leaves = materialize(attach_groups(numbered, sources, ["source"], ["_number"]).select(
        "tree", (F.col("_number") - F.col("first")).alias("place"), "size",
        F.col("leaf").alias("digest"), "doc_id", "found"))

    layers = _forward(leaves)
    tops = layers.pop().select(F.lit(0).cast("long").alias("tree"),
                               (F.col("tree") - 1).alias("place"),
                               F.lit(sources.count()).cast("long").alias("size"), "digest")
    upper = _forward(tops)
    top = upper.pop().first()
    root = top["digest"] if top else None
    start = records.sparkSession.range(1 if top else 0).select(
        F.lit(0).cast("long").alias("tree"), F.lit(0).cast("long").alias("place"),
        F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"))
    paths = _back(upper, start).select("place", "path").join(
        tops.select("place", F.col("digest").alias("subroot")), "place")
    paths = _back(layers[1:], paths.select((F.col("place") + 1).alias("tree"), F.lit(0).cast(
        "long").alias("place"), "path", "subroot"))

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            digests = rows["digest"][1:]
            levels = _rise(digests, rows["size"][1])
            shared = _paths(levels, rows["path"][0])
            tails = ["".join(path) for path in shared]
            proofs, folded = [], []
            for i, found in enumerate(rows["found"][1:]):
                before, after = _siblings(digests, i) if len(levels) > 1 else ("", "")
                path = shared[i // FANOUT] if len(levels) > 1 else shared[0]
                tail = tails[i // FANOUT] if len(levels) > 1 else tails[0]
                proofs.append(_digest(before + after + tail))
                if len(levels) > 1:
                    found = _digest(before + found + after)
                for j in range(0, len(path), 2):
                    found = _digest(path[j] + found + path[j + 1])
                folded.append(found)
            ids = pa.array(rows["doc_id"][1:], to_arrow_type(id_type))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(digests), pa.array(rows["subroot"][:1] * len(digests)),
                 pa.array(proofs), pa.array(folded)],
                ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

    proven = _queue_back(layers[0], paths).mapInArrow(
        prove, f"doc_id {id_type.simpleString()}, leaf string, subroot string, proof_sha256 string, "
               "folded_root string")
    return proven.select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"),
                         "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root)).alias("verified"))
