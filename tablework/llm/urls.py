"""Allow or block web addresses by host rules, and by a character language model elsewhere."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablework.llm.common import read
from tablework.session import materialize

# Site rules: (verdict, host, path prefix).
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
ORDER = 5
# Bits of one character in a key; three characters fit into a long.
FIELD_BITS = 21
# URLs are scored in chunks of about this many characters.
CHUNK_CHARACTERS = 1 << 17
PRIOR = 4.0
CHARACTERS = 256.0
BIN = 0.01


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null and where ``://`` is missing."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.coalesce(F.translate(host, upper, lower), F.lit("")),
            F.coalesce(path, F.lit("")))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule for the host or a parent domain whose path begins the URL's path."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"),
                                      F.lit(domain + prefix).alias("rule"))).otherwise(found)
    return found


def _windows(urls: pa.Array | pa.ChunkedArray) -> pd.DataFrame:
    """Each character of the URLs with the ORDER characters before it, and its URL's row.

    A window is six fields in two numbers, head and tail. A field holds a character's code + 2,
    or 1 before the URL's start.
    """
    texts = [text or "" for text in urls.to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.int64) + 2
    lengths = np.array([len(t) for t in texts], np.int64)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    packed = np.zeros((2, len(codes)), np.int64)
    for back in range(ORDER + 1):
        field = np.ones(len(codes), np.int64)
        field[back:] = codes[:len(codes) - back] if back < len(codes) else 1
        field[place < back] = 1
        packed[back // 3] |= field << (FIELD_BITS * (back % 3))
    return pd.DataFrame({"head": packed[1], "tail": packed[0],
                         "row": np.repeat(np.arange(len(texts)), lengths)})


def _keys(windows: pd.DataFrame) -> pd.DataFrame:
    """The windows cut to 0 to ORDER characters of context: by order, context then character.

    A field of 0 is left out, so a key tells its order. The last field is 0 in the key of a
    context, which stands for any character after it.
    """
    def lowest(fields: int) -> int:
        return (1 << FIELD_BITS * min(max(fields, 0), 3)) - 1

    return pd.concat([windows.assign(head=windows["head"] & lowest(order - 2),
                                     tail=windows["tail"] & lowest(order + 1) & ~lowest(dropped))
                      for order in range(ORDER + 1) for dropped in (1, 0)], ignore_index=True)


def character_counts(urls: DataFrame) -> DataFrame:
    """How often each character follows each context in URLs (columns url and accepted).

    One row per key (head, tail) with its exact counts in accepted and rejected URLs, yes and
    no. They are added up within each batch before the shuffle; the table grows with the URLs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = _windows(batch["url"])
            accepted = batch["accepted"].to_numpy(zero_copy_only=False).astype(np.int64)
            windows["yes"] = accepted[windows.pop("row")]
            windows["no"] = 1 - windows["yes"]
            distinct = windows.groupby(["head", "tail"], as_index=False, sort=False).sum()
            yield pa.RecordBatch.from_pandas(
                _keys(distinct).groupby(["head", "tail"], as_index=False, sort=False).sum(),
                preserve_index=False)

    return (urls.select("url", "accepted")
            .mapInArrow(count, "head long, tail long, yes long, no long")
            .groupBy("head", "tail").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")))


def log_ratio(urls: pa.Array | pa.ChunkedArray, counts: pd.DataFrame) -> np.ndarray:
    """Mean log-likelihood difference per character, accepted minus rejected.

    ``counts`` holds the counted keys among those of the URLs. Each order's estimate is smoothed
    towards the next lower one. An empty URL scores 0.
    """
    windows = _windows(urls)
    distinct = windows[["head", "tail"]].drop_duplicates()
    found = _keys(distinct).merge(counts, "left", ["head", "tail"])[["yes", "no"]].fillna(0)
    chance = np.full((len(distinct), 2), 1.0 / CHARACTERS)
    for seen, hits in found.to_numpy(float).reshape(ORDER + 1, 2, len(distinct), 2):
        chance = (hits + PRIOR * chance) / (seen + PRIOR)
    place = windows.groupby(["head", "tail"], sort=False).ngroup().to_numpy(np.int64)
    difference = (np.log(chance[:, 0]) - np.log(chance[:, 1]))[place]
    row = windows["row"].to_numpy()
    length = np.maximum(np.bincount(row, minlength=len(urls)), 1)
    return np.bincount(row, difference, minlength=len(urls)) / length


def with_scores(pages: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each URL's :func:`log_ratio` as ``score`` to the pages (page_id and url).

    The pages are dealt into chunks of bounded text. Each chunk asks once for every key that it
    needs, so that a key common to all URLs does not meet in one task.
    """
    characters = pages.agg(F.sum(F.length("url"))).first()[0] or 0
    chunks = pages.select("page_id", "url", F.pmod(
        F.xxhash64("page_id", "url"), F.lit(characters // CHUNK_CHARACTERS + 1)).alias("chunk"))

    def needed(chunk: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        keys = _keys(_windows(part["url"])[["head", "tail"]].drop_duplicates()).drop_duplicates()
        return pa.Table.from_pandas(keys.assign(chunk=chunk[0].as_py()), preserve_index=False)

    def score(part: pa.Table, known: pa.Table) -> pa.Table:
        ratio = log_ratio(part["url"], known.select(["head", "tail", "yes", "no"]).to_pandas())
        return part.select(["page_id", "url"]).append_column("score", pa.array(ratio, pa.float64()))

    known = (chunks.groupBy("chunk").applyInArrow(needed, "head long, tail long, chunk long")
             .join(counts, ["head", "tail"]))
    schema = StructType([*pages.select("page_id", "url").schema, StructField("score", DoubleType())])
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(score, schema)


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates labelled rows (columns accepted and score).

    Maximises the mean of the two classes' hit rates over scores in bins of ``BIN``; 0 when a
    class is absent. Only the bins' counts reach the driver.
    """
    bins = (scored.groupBy(F.greatest(F.lit(-2000), F.least(
        F.lit(2000), F.floor(F.col("score") / BIN))).alias("bin"))
        .agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
        .toPandas().sort_values("bin"))
    yes, no = bins["yes"].sum(), bins["no"].sum()
    if not yes or not no:
        return 0.0
    below_yes = np.concatenate([[0], np.cumsum(bins["yes"])]) / yes
    below_no = np.concatenate([[0], np.cumsum(bins["no"])]) / no
    gain = below_no - below_yes
    # A cut lies in the middle of the gap between two bins that hold scores.
    bin_ = bins["bin"].to_numpy(float)
    edges = (np.append(bin_, bin_[-1] + 1) + np.append(bin_[0], bin_ + 1)) / 2 * BIN
    best = np.flatnonzero(gain >= gain.max() - 1e-12)
    return float(edges[best[len(best) // 2]])


def judge_urls(pages: DataFrame,
               rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Allow or block each page's URL: by its longest matching rule, else by language model.

    URLs that a rule decides teach two variable-order character models, one of accepted and one
    of rejected URLs; every fifth of them is held out to calibrate the threshold on the
    length-normalised log-likelihood difference. A null or empty URL scores 0. Each input row
    gives one row: page_id, host, path, rule (null without one), verdict, score.
    """
    def ruled(table: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        found = table.withColumns({"host": host, "path": path}).withColumn(
            "found", matching_rule(F.col("host"), F.col("path"), rules))
        return found.withColumn("accepted", F.col("found.verdict") == "allow")

    pages = pages.select("page_id", "url")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counts = character_counts(ruled(pages).where(F.col("found").isNotNull() & ~held_out))
    scored = ruled(materialize(with_scores(pages, counts)))
    threshold = calibrated_threshold(scored.where(F.col("found").isNotNull() & held_out))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= threshold, "allow")
                         .otherwise("block"))
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"),
        "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judge_urls(read(spark, folder, "pages", "page_id", "url"))
