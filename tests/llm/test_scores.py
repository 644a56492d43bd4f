"""Token counts, mixing, chat formatting, quality, digests, URLs and the pipeline."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablework.llm import chat, fingerprint, mixing, quality, tokens, urls
from tablework.llm.trees import BoostedTrees, depth, flat_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(VOCABULARY)
    # Every assigned block of characters, in texts made up for the test.
    points = [chr(i) for i in range(0x20000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c} {c}1{c}{c}" for c in points[i:i + 64])
             for i in range(0, len(points), 64)]
    texts += ["it's  we'll\n\n x<|endoftext|> y <|endoftext|>", "", None, " ", "ab " * 50000]
    rows = tokens.token_counts(docs(spark, texts), VOCABULARY).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (
            len(text.encode()), n, n > 512)
    assert len(rows) == len(texts)
    assert tokens.token_counts(docs(spark, []), VOCABULARY).count() == 0


def test_a_full_cache_starts_again():
    with open(VOCABULARY, encoding="utf-8") as file:
        lengths = tokens.TokenLengths(file.read(), [" the"], limit=3)
    assert [lengths.count(f" the w{i} x{i}") for i in range(20)] == [
        lengths.encoded(f" the w{i} x{i}") for i in range(20)]
    assert len(lengths) <= lengths.limit and " the" in lengths


def test_targets_share_by_weight_under_the_limit(spark):
    sizes = [("a", 10), ("b", 600), ("c", 200), ("d", 190), (None, 0)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(
        spark.createDataFrame(sizes, "source string, size long")).collect()}
    # Weights 5, 2, 1, 5, 2: a stops at 30 and d at 570; b and c share the other 400 as 2 to 1.
    assert got == pytest.approx({"a": 30.0, "b": 400 * 2 / 3, "c": 400 / 3, "d": 570.0, None: 0.0})


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 5 else None, 1) for i in range(6000)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.repetition_plan(corpus)
    got = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                     F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) < 0.1 * r["target"] for r in got)
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert sorted(plan.collect()) == sorted(mixing.repetition_plan(corpus.repartition(7)).collect())
    assert mixing.mix(corpus).count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix(corpus.limit(0)).count() == 0


def test_small_sources_come_near_their_targets(spark):
    # Sources of 30 documents whose sizes differ a lot, and one that holds most words.
    rows = [(i, "w " * (1 + i * i % 190), f"s{i % 12:02}", 1) for i in range(360)]
    rows += [(1000 + i, "w " * 50, "z", 1) for i in range(3000)]
    plan = mixing.repetition_plan(spark.createDataFrame(
        rows, "doc_id long, text string, source string, copies int")).collect()
    taken, targets = Counter(), {}
    sizes = Counter()
    for row in plan:
        assert row["size"] == len(row["text"].split())
        assert 0 <= row["copies"] <= 3
        taken[row["source"]] += row["size"] * row["copies"]
        sizes[row["source"]] += row["size"]
        targets[row["source"]] = row["target"]
    assert all(row["source_size"] == sizes[row["source"]] for row in plan)
    assert all(abs(taken[s] - targets[s]) < 0.05 * targets[s] for s in targets)


def test_preferences_share_their_prompt(spark):
    # Invented chat turns.
    shared = [(0, "user", "hi"), (1, "assistant", "yes <|end|>"), (2, "user", None)]
    turns = [(1, side, *turn) for side in ("chosen", "rejected") for turn in shared + shared[:1]]
    turns += [(1, "chosen", 3, "assistant", "good"), (1, "rejected", 3, "assistant", "b\u00e4d"),
              (2, "chosen", 0, None, "alone")]
    rows = {r["pair_id"]: r for r in chat.format_preferences(spark.createDataFrame(
        turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    one = rows[1]
    assert one["prompt"] == ("<|user|>\nhi<|end|>\n<|assistant|>\nyes < |end|><|end|>\n"
                             "<|user|>\n<|end|>\n")
    assert one["chosen"] == "<|assistant|>\ngood<|end|>\n" and one["usable"]
    for side in ("chosen", "rejected"):
        (span,) = one[f"{side}_spans"]
        assert one[side][span["start"]:span["end"]] in ("good<|end|>", "bäd<|end|>")
    assert (rows[2]["prompt"], rows[2]["rejected"], rows[2]["usable"]) == ("", "", False)


def test_turns_with_equal_numbers_and_no_turns(spark):
    schema = "pair_id long, side string, turn long, role string, text string"
    # Invented chat turns; the order of rows must not matter.
    turns = [(1, "chosen", 0, "user", "b"), (1, "chosen", 0, "assistant", "c"),
             (1, "chosen", 0, "user", "a"), (1, "chosen", None, "user", "first")]
    for rows in (turns, turns[::-1]):
        (one,) = chat.format_preferences(spark.createDataFrame(rows, schema)).collect()
        assert one["chosen"] == "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in (
            ("user", "first"), ("assistant", "c"), ("user", "a"), ("user", "b")))
        assert (one["prompt_turns"], one["rejected"], one["usable"]) == (0, "", False)
    assert chat.format_preferences(spark.createDataFrame([], schema)).count() == 0


def test_flat_trees_equal_the_expression(spark):
    trees = BoostedTrees([(1.0, (0, 0.5, -1.0, (1, 2.0, 0.25, 1.0))), (0.5, (1, 1.0, 2.0, -2.0))])
    values = np.array([[0.0, 1.0], [1.0, 1.5], [1.0, 3.0], [0.5, 2.0]])
    got = [r[0] for r in spark.createDataFrame(values.tolist(), "a double, b double").select(
        trees.expression([F.col("a"), F.col("b")])).collect()]
    assert got == pytest.approx(list(flat_scores(values, trees.flattened(), max(
        depth(t) for _, t in trees.trees))))
    assert got[0] == pytest.approx(1 / (1 + np.exp(0.0)))


def test_quality_is_right_on_held_out_documents(spark, sf_small):
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    rows = quality.corpus_quality(spark, sf_small).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.95


def test_quality_of_odd_texts_and_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    texts = docs(spark, [None, "", "\n", "x" * 2_000_000, "a\nb\na"])
    assert quality.good_documents(texts, none).count() == 5
    stats = quality.text_statistics(pa.array(["a b\na b\nc D!", None]))
    named = dict(zip(quality.FEATURES, stats[0]))
    assert named["different_words"] == pytest.approx(4 / 6)
    assert named["different_lines"] == pytest.approx(2 / 3)
    assert named["upper"] == pytest.approx(1 / 12) and not stats[1].any()


def test_quality_of_no_documents_and_of_two_labels_for_one(spark):
    labels = spark.createDataFrame([(0, 0), (0, 1), (0, None), (None, 1)], "doc_id long, quality int")
    assert quality.good_documents(docs(spark, []), labels).count() == 0
    # Both labels count, which leaves the model undecided.
    scored = docs(spark, ["a b"]).select(quality.quality_score(
        F.col("text"), quality.quality_model(docs(spark, ["a b"]), labels)))
    assert scored.first()[0] == pytest.approx(0.5)


def test_digests_of_very_long_texts_and_of_none(spark):
    draw = np.random.default_rng(4)
    long = "".join(map(chr, draw.integers(97, 123, 1_500_000)))
    texts = docs(spark, [long, long[:-500_000], "x" * 1_000_000])
    ranks = fingerprint.entropy_ranks(texts)
    whole, part, flat = (r[0] for r in texts.orderBy("doc_id").select(
        fingerprint.digest_column(F.col("text"), ranks)).collect())
    assert fingerprint.digest_likeness(whole, part) > 0.9 > 0.2 > fingerprint.digest_likeness(whole, flat)
    none = docs(spark, [])
    assert none.select(fingerprint.digest_column(
        F.col("text"), fingerprint.entropy_ranks(none))).count() == 0


def test_digests_of_equal_edited_and_other_texts(spark):
    draw = np.random.default_rng(3)
    text, other = ("".join(map(chr, draw.integers(97, 123, 6000))) for _ in range(2))
    texts = [text, text, text[:4500] + other[:1500], other, "short", "short", "shorn", "", None]
    ranks = fingerprint.entropy_ranks(docs(spark, texts))
    alone = [fingerprint.digests(pa.array([t]), ranks)[0] for t in texts[:-1]]
    together = fingerprint.digests(pa.array(texts), ranks)
    assert together == [*alone, ""]
    same, near, far = (fingerprint.digest_likeness(alone[0], alone[i]) for i in (1, 2, 3))
    assert same == 1.0 and near > 0.5 and far < 0.2
    assert alone[4] == alone[5] != alone[6]
    assert fingerprint.digest_likeness("", "") == 1.0 and fingerprint.digest_likeness("", alone[0]) == 0


def test_short_texts_stay_alike_after_an_edit(spark):
    draw = np.random.default_rng(5)
    ranks = fingerprint.entropy_ranks(docs(spark, []))
    for size in (8, 12, 40, 63, 64, 100, 255, 300):
        text, other = ("".join(map(chr, draw.integers(97, 123, size))) for _ in range(2))
        one, near, far = fingerprint.digests(
            pa.array([text, text[:size - size // 4] + other[:size // 4], other]), ranks)
        assert fingerprint.digest_likeness(one, near) > 0.3 > 0.15 > fingerprint.digest_likeness(one, far)


def test_entropy_levels_equal_the_definition():
    data = np.frombuffer(b"abcabc" * 9 + b"x" * 70 + bytes(range(100)), np.uint8)
    got = fingerprint.entropy_levels(data)
    for i in range(len(data) - 63):
        share = np.unique(data[i:i + 64], return_counts=True)[1] / 64
        assert abs(got[i] - -(share * np.log2(share)).sum() / 6 * 1000) <= 1.01


def test_urls_follow_the_longest_rule(spark):
    cases = [("HTTP://A.Example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
             ("x://net", "net", "", None, None), ("x://b.net/", "b.net", "/", "net/", "block"),
             ("x://example.com/de/#a", "example.com", "/de/", "example.com/de/", "block"),
             ("x://notexample.com/de/", "notexample.com", "/de/", None, None),
             ("x://w.org/fr/a://b", "w.org", "/fr/a://b", "org/fr/", "allow"),
             (None, "", "", None, None), ("no scheme", "", "", None, None)]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string")
    for row in urls.judge_urls(pages).collect():
        _, host, path, rule, verdict = cases[row["page_id"]]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict if rule else row["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_repeated_and_very_long_urls(spark):
    long = "x://long.site/" + "ab/" * 20_000
    rows = [(1, "x://a.net/b"), (1, "x://a.net/b"), (2, long), (2, long), (None, "x://other/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = Counter((r["page_id"], r["host"], len(r["path"])) for r in urls.judge_urls(pages).collect())
    assert got == {(1, "a.net", 2): 2, (2, "long.site", 60_001): 2, (None, "other", 1): 1}


def test_url_model_tells_unseen_urls_apart(spark):
    """Trained on invented sites, judged on addresses that no rule covers."""
    rows = [(i, f"x://shop{i}.bad/cheap-pills/{i}") for i in range(300)]
    rows += [(i + 1000, f"x://lib{i}.good/article/{i}") for i in range(300)]
    rows += [(5000, "x://a.other/cheap-pills/9999"), (5001, "x://a.other/article/9999")]
    rules = (("block", "bad", "/"), ("allow", "good", "/"))
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()}
    assert got == {5000: "block", 5001: "allow"}


def test_url_scores_come_from_exact_counts(spark):
    """Many invented addresses, with far more contexts than a table of fixed size could hold."""
    draw = np.random.default_rng(1)
    letters = draw.integers(97, 123, (12_000, 24)).astype(np.uint8)
    rows = [(i, f"x://{'good' if i % 2 else 'bad'}/{bytes(word).decode()}")
            for i, word in enumerate(letters)]
    rows += [(20_000 + i, f"y://c/{url[-9:]}\u00e9") for i, url in rows[:40]] + [(30_000, "")]
    rules = (("block", "bad", "/"), ("allow", "good", "/"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    learned = pages.where("page_id < 20000 AND pmod(xxhash64(url), 5) != 0").collect()
    counts = Counter()
    for _, url in learned:
        side, padded = url.startswith("x://good/"), "\0" * urls.ORDER + url
        for at in range(urls.ORDER, len(padded)):
            for order in range(urls.ORDER + 1):
                context = padded[at - order:at]
                counts.update([(side, context), (side, context, padded[at])])

    def chance(side, context, character):
        lower = chance(side, context[1:], character) if context else 1 / urls.CHARACTERS
        return ((counts[side, context, character] + urls.PRIOR * lower)
                / (counts[side, context] + urls.PRIOR))

    got = {r["page_id"]: r["score"] for r in urls.judge_urls(pages, rules).collect()}
    assert len(got) == len(rows)
    for i, url in rows[-41:]:
        padded = "\0" * urls.ORDER + url
        steps = [np.log(chance(True, padded[at:at + urls.ORDER], c)
                        / chance(False, padded[at:at + urls.ORDER], c)) for at, c in enumerate(url)]
        assert got[i] == pytest.approx(np.mean(steps) if steps else 0.0, abs=1e-9)


def test_pipeline_stages_keep_the_documents_columns(spark, sf_tiny):
    raw = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    left = raw
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, left, sf_tiny)
        assert after.columns == raw.columns and after.count() <= left.count()
        left = after
    assert corpus_pipeline.run(spark, sf_tiny).count() > 0


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pipeline_stages_on_odd_documents(spark, sf_tiny, kind):
    """Nulls in all columns, repeated rows, a very long text, and names that the stages use."""
    raw = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    whole = [r.asDict() for r in raw.limit(30).collect()]
    rows = whole + whole[:3] + [{**r, c: None} for r, c in zip(whole, raw.columns)]
    rows += [dict.fromkeys(raw.columns), {**whole[0], "text": " ".join(
        f"word{i}" for i in range(200_000))}, {**whole[1], "text": ""}]
    extra = ["size", "copies", "quality", "class_id", "spans", "_found", "item_id", "n_words",
             "target", "hash", "part"]
    left = spark.createDataFrame(rows if kind == "odd" else [], raw.schema).withColumns(
        {c: F.lit(c) for c in extra})
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, left, sf_tiny)
        if name != "mixing":
            assert after.columns == columns
            left = after.checkpoint()
        assert all(r[c] == c for r in after.select(*extra).distinct().collect() for c in extra)
        assert after.isEmpty() == (kind == "empty")
