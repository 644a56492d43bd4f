"""Exact token counts of whole texts for a byte-level BPE vocabulary.

BPE never merges across pre-tokens, so a text's count is the sum of its pre-tokens' counts.
Every task looks these up in two tiers: a broadcast table of the corpus' most frequent
pre-tokens, then a cache that each Python worker fills as it meets rarer ones. Pre-tokens are
never shuffled; only bounded sketches of frequent ones are merged.
"""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import regex
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import read

# How byte-level BPE vocabularies of this family split a text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class differs between Unicode versions: texts with them take the library's
# own splitting.
UNSETTLED = regex.compile(r"[\u0558-\u058F\u088F-\u1FFF\u2080-\u209F\uA7CE-\uABFF"
                          r"\U00010000-\U0001EFFF\U0002A000-\U0010FFFF]")
FREQUENT = 10_000
CACHED = 200_000


class TokenLengths(dict):
    """Tokens per pre-token: the frequent ones given, others encoded when first met.

    At ``limit`` entries the cache starts again from the frequent ones, which bounds its memory.
    """

    def __init__(self, vocabulary: str, frequent: list[str], limit: int = CACHED):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.frequent = {word: self.encoded(word) for word in frequent}
        self.limit = limit + len(frequent)
        super().__init__(self.frequent)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        count = self[word] = self.encoded(word)
        return count

    def count(self, text: str) -> int:
        """Tokens of a text, as the library's default encoding gives them."""
        if (self.special and self.special.search(text)
                or not text.isascii() and UNSETTLED.search(text)):
            return self.encoded(text)
        return sum(map(self.__getitem__, PRE_TOKENS.findall(text)))


_loaded: dict[str, TokenLengths] = {}


def _lengths(shared: Broadcast) -> TokenLengths:
    """The Python worker's lookup table for a broadcast vocabulary, made once per worker."""
    key, vocabulary, frequent = shared.value
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TokenLengths(vocabulary, frequent)
    return _loaded[key]


def frequent_pre_tokens(docs: DataFrame, count: int = FREQUENT) -> list[str]:
    """The corpus' most frequent words with their leading blank, by merged bounded sketches.

    Every text is read. Sketches are merged in two steps, so that no task receives one from
    each input partition. The list only speeds up the counting: any list gives equal counts.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\p{L}+"), F.lit(0)))
                        .alias("word"), (F.spark_partition_id() % 64).alias("part"))
    parts = words.groupBy("part").agg(F.expr("approx_top_k_accumulate(word, 50000) AS sketch"))
    # Grouped by a value that is the same for all, as sketches of no rows cannot be combined.
    merged = parts.groupBy(F.col("part") < 0).agg(
        F.expr("approx_top_k_combine(sketch, 50000) AS sketch"))
    top = merged.select(F.expr(f"approx_top_k_estimate(sketch, {int(count)}) AS top")).collect()
    return [row["item"] for found in top for row in found["top"]]


def token_counts(docs: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether it exceeds ``limit`` tokens.

    ``vocabulary_path`` is a tokenizer file in JSON; the driver reads it and sends it to the
    workers. Begin and end tokens are not counted; a special token's string inside a text is one
    token, as in the library's default. A null or empty text has 0 bytes and 0 tokens. Each
    input row gives one row: doc_id, n_bytes, n_tokens, over_limit.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(
        (uuid.uuid4().hex, vocabulary, frequent_pre_tokens(texts)))

    @F.arrow_udf("long")
    def tokens(column: pa.Array) -> pa.Array:
        lengths = _lengths(shared)
        return pa.array([lengths.count(text.as_py()) for text in column], pa.int64())

    return texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens")).withColumn(
                            "over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, folder: str,
                        vocabulary_path: str | None = None) -> DataFrame:
    """Token counts of the corpus; the vocabulary defaults to one in ``$TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read(spark, folder, "documents", "doc_id", "text"), path)
