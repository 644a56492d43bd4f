"""Jobs on words and characters, compared with plain Python on small invented texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.llm import contamination, neardup, privacy, repeats
from tablework.llm.components import connected_components

DOCS = "doc_id long, text string, mark string, n_words int, starts int, base int, class_id int"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the jobs use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "m", 1, 2, 3, 4) for i, t in zip(ids, texts)], DOCS)


def invented(seed, count=60):
    """Texts from few words, with shared passages, copies and near copies; made up for the test."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é\u00a0ü", "Ab-c", "x\x0by"]
    shared = [draw.choices(words, k=50) for _ in range(4)]
    texts = []
    for _ in range(count):
        own = draw.choices(words, k=draw.choice([0, 3, 40, 300]))
        if draw.random() < 0.5:
            at = draw.randint(0, len(own))
            own[at:at] = draw.choice(shared)
        texts.append(draw.choice([" ", "\n", "\t "]).join(own))
    for text in texts[:8]:
        changed = text.split(" ")
        changed[len(changed) // 2] = "changed"
        texts += [text, " ".join(changed)]
    return [*texts, None, "", " \n ", "one", "one", "a b c d e f " * 40]


@pytest.mark.parametrize("shared", [1 << 28, 0])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, shared):
    monkeypatch.setattr(repeats, "GATHERED", 500)
    monkeypatch.setattr(repeats, "SHARED_CELLS", shared)
    texts = invented(1)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"])
           for r in repeats.remove_repeats(table(spark, texts).repartition(5)).collect()}
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    for number, words in enumerate(split):
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        left = b" ".join(w for w, k in zip(words, keep) if k).decode()
        assert got[number] == (len(words), len(words) - sum(keep), left)
    assert repeats.remove_repeats(table(spark, [])).count() == 0


@pytest.mark.parametrize("size", [300, 3000])
def test_few_single_anchors_pass_the_sketch_at_any_size(spark, monkeypatch, size):
    monkeypatch.setattr(repeats, "SEGMENT", 1 << 10)
    texts = [" ".join(f"{i}-{j}" for j in range(120)) for i in range(size)]
    docs = table(spark, texts).select("doc_id", "text", F.xxhash64("text").alias("mark"))
    count = repeats.sketch_cells(docs)
    bits = repeats.shared_sketch(repeats.anchor_sketch(docs, 35, count), count)
    hashes = np.random.default_rng(size).integers(0, 1 << 63, 20_000).astype(np.uint64)
    assert repeats._seen(bits, hashes).mean() < 0.1
    assert bits.any()


def test_rows_equal_in_id_and_text_repeat_each_other(spark):
    text = " ".join(map(str, range(40)))
    rows = repeats.remove_repeats(table(spark, [text, text, "other"], [None, None, None])).collect()
    assert sorted(r["n_removed"] for r in rows) == [0, 40, 40]


@pytest.mark.parametrize("chunk", [256, 3])
def test_similar_documents_equal_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(neardup, "CHUNK", chunk)
    texts = invented(2)
    rows = neardup.similar_documents(table(spark, texts)).collect()
    grams = []
    for text in texts:
        words = (text or "").encode().split()
        grams.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words
                     else {()})
    near = {i: {j for j, b in enumerate(grams) if i != j and len(a & b) >= 0.8 * len(a | b)}
            for i, a in enumerate(grams)}
    least = dict(enumerate(range(len(texts))))
    for _ in texts:
        least = {i: min([least[i], *(least[j] for j in near[i])]) for i in near}
    assert {r["doc_id"]: (r["n_links"], r["class_id"]) for r in rows} == {
        i: (len(near[i]), least[i]) for i in near}
    kept = neardup.without_near_copies(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(least.values()))


def test_one_of_several_equal_rows_stays(spark):
    docs = table(spark, ["a b c d e f", "a b c d e f", None, ""], [7, 7, 8, 9])
    assert sorted(r["doc_id"] for r in neardup.without_near_copies(docs).collect()) == [7, 8]
    assert neardup.without_near_copies(table(spark, [])).count() == 0


def test_band_shape_meets_the_recall():
    bands, rows = neardup.band_shape(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= neardup.MOST_HASHES
    with pytest.raises(ValueError):
        neardup.band_shape(0.01, 0.999)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def contaminated(texts, items):
    """Windows of ten words, or whole shorter items, found by trying every place."""
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = defaultdict(set)
    for number, item in enumerate(items):
        own = words(item)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i:i + size])].add(str(number))
    for number, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        yield number, (len(own), len(hit), sorted(found), bool(hit))


@pytest.mark.parametrize("short", [False, True])
def test_contamination_equals_brute_force(spark, short):
    texts = invented(3)
    items = [" ".join((t or "").upper().split()[5:30]) for t in texts[:9]] + [None, ""]
    items += ["W7 w8", "one", "Ü"] if short else []
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(table(spark, texts), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"])
            for r in found} == dict(contaminated(texts, items))
    clean = contamination.without_contaminated(table(spark, texts), benchmark)
    assert clean.columns == table(spark, []).columns
    assert clean.count() == sum(not r["contaminated"] for r in found)


def test_contamination_of_empty_tables_and_equal_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = contamination.find_contamination(table(spark, ["a", "a", None], [1, 1, None]), none)
    assert sorted((r["n_words"], r["n_hit"]) for r in rows.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert contamination.find_contamination(table(spark, []), none).count() == 0


def test_very_long_texts(spark):
    """Passages at the very end of a long text count like any other; made up for the test."""
    long = [f"w{i}" for i in range(300_000)]
    passage = [f"p{i}" for i in range(60)]
    docs = table(spark, [" ".join(long + passage), " ".join(["head", *long]), " ".join(passage)])
    benchmark = spark.createDataFrame([(5, " ".join(passage[20:45]))], "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"]) for r in found} == {
        0: (300_060, 25), 1: (300_001, 0), 2: (60, 25)}
    near = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in neardup.similar_documents(docs).collect()}
    assert near == {0: (0, 1), 1: (0, 1), 2: (2, 0)}
    removed = {r["doc_id"]: r["n_removed"] for r in repeats.remove_repeats(docs).collect()}
    assert removed == {0: 300_060, 1: 300_000, 2: 60}


# Invented addresses and numbers, some of them damaged on purpose.
PERSONAL = [
    "a@b.com_x@y.org a@b.c@d.e.f .@-.x", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.4 1.2.3",
    "4785 3805-9239 1141x 47853805923911414785380592391141 +1 (743) 555-3824. +1234567",
    "é@x.y ü 4111111111111111,4111 1111 1111 1111 1 2", "\U0001F600 a@b.cc 10.0.0.1",
    "+1+234567890+1 23 456 7890 ", "a" * 20000 + "@b.c " + "1" * 20000 + " " + "1." * 5000, None, ""]
RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def checked(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {"email": True, "phone": 9 <= len(digits) <= 15,
            "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0}[kind]


def test_base_spans_equal_the_plain_patterns(spark):
    found = privacy.find_personal_data(table(spark, PERSONAL)).collect()
    for row in found:
        text = PERSONAL[row["doc_id"]] or ""
        want = sorted((m.start(), n, m.end()) for n, (kind, rule) in enumerate(RULES.items())
                      for m in re.finditer(rule, text) if checked(kind, m[0]))
        assert [tuple(s) for s in row["base"]] == want
        assert set(want) <= {tuple(s) for s in row["spans"]}


def test_redaction_keeps_the_rest_of_the_text(spark):
    docs = table(spark, ["call +1 (743) 555-3824 or mail a@b.com!", "\U0001F600 10.0.0.1 é", None])
    left = privacy.redact(docs)
    assert left.columns == docs.columns
    assert [r["text"] for r in left.orderBy("doc_id").collect()] == [
        "call [PHONE] or mail [EMAIL]!", "\U0001F600 [IP] é", None]
    assert privacy.redact(table(spark, [])).count() == 0


def test_numbers_in_other_formats_are_found(spark):
    # Invented numbers. Most texts write them in the strict formats that the trees learn from.
    draw = random.Random(8)

    def digits(count):
        return "".join(draw.choices("0123456789", k=count))

    def card():
        first = digits(15)
        odd = sum(int(c) for c in first[1::2]) + sum(sum(divmod(2 * int(c), 10)) for c in first[::2])
        return first + str(-odd % 10)

    words = "the river ran past mill and town while some people waited for a boat".split()

    def around(*numbers):
        return " ".join([*draw.choices(words, k=8), *numbers, *draw.choices(words, k=8)])

    texts = [around(f"+1 ({digits(3)}) {digits(3)}-{digits(4)}") for _ in range(400)]
    texts += [around(card()) for _ in range(400)]
    texts += [around() for _ in range(200)]
    first = len(texts)
    for _ in range(50):
        four = card()
        texts += [around(f"{digits(3)}-{digits(3)}-{digits(4)}"),
                  around(f"({digits(3)}) {digits(3)}-{digits(4)}"),
                  around(".".join(four[i:i + 4] for i in (0, 4, 8, 12)))]
    clean = len(texts)
    for _ in range(50):
        texts += [around(f"20{digits(2)}-0{draw.randint(1, 9)}-1{draw.randint(0, 9)}"),
                  around(f"20{digits(2)}-000{digits(6)}"), around(digits(10))]
    found = {r["doc_id"]: r for r in privacy.find_personal_data(table(spark, texts)).collect()}
    assert all(len(found[i]["base"]) == (i < 800) for i in range(first))
    assert all(len(found[i]["spans"]) == (i < 800) for i in range(first))
    hits = [bool(found[i]["spans"]) for i in range(first, clean)]
    assert [sum(hits[i::3]) >= 40 for i in range(3)] == [True] * 3
    # An order number whose digits happen to pass the card checksum is a card by the strict format.
    added = [len(found[i]["spans"]) - len(found[i]["base"]) for i in range(clean, len(texts))]
    assert sum(added) <= 3


def test_rare_personal_data_calibrates_from_all_texts(spark):
    """One made-up address in 50 texts; the few texts beside those learned from hold none."""
    texts = [f"ask user{i}@site.org" if i % 50 == 0 else f"order 1234567{i}" for i in range(6000)]
    _, threshold = privacy.learn_selection(
        spark.createDataFrame([(t,) for t in texts], "text string"), most=300)
    assert threshold <= 1.0


def test_corpus_results_carry_checksums(spark, sf_tiny):
    rows = repeats.corpus_without_repeats(spark, sf_tiny).collect()
    whole = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_tiny}/documents.parquet")
             .collect()}
    for row in rows:
        if not row["n_removed"]:
            plain = b" ".join((whole[row["doc_id"]] or "").encode().split())
            assert row["kept_sha256"] == hashlib.sha256(plain).hexdigest()
