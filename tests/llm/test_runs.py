"""Periodic runs, compared with a search through all periods of invented texts."""

import random

import pytest

from tablework.llm.runs import collapse_runs

DOCS = "doc_id long, text string, mark string, runs int, start int, period int"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the job uses itself."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "m", 1, 2, 3) for i, t in zip(ids, texts)], DOCS)


def all_runs(words):
    """Longest stretches by period; of the periods of one stretch the smallest counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, p, n) for (s, n), p in found.items())


def invented(seed):
    """Texts with runs of short and long periods, nested and touching ones too."""
    draw = random.Random(seed)
    texts = []
    for size in [0, 5, 30, 200, 700] * 6:
        words = draw.choices("abcdefgh", k=size)
        for _ in range(draw.randint(0, 4)):
            base = draw.choices("abc", k=draw.choice([1, 2, 3, 6, 12, 35]))
            if draw.random() < 0.3:
                base = base * 5 + ["x"]
            rounds = (base * 30)[:int(len(base) * draw.uniform(3, 9))]
            at = draw.randint(0, len(words))
            words[at:at] = rounds
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return [*texts, None, "", " \n ", "a", "a a a a a", "a a a a a a", "ab " * 500]


@pytest.mark.parametrize("tile", [16, 64, 1 << 16])
def test_runs_equal_brute_force(spark, tile):
    texts = invented(tile)
    rows = collapse_runs(table(spark, texts).repartition(3), tile).collect()
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["text"]) for r in rows}
    for number, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        cut = {i for start, period, length in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in cut)
        assert got[number] == (runs, left), number


def test_repeated_rows_and_empty_tables(spark):
    rows = collapse_runs(table(spark, ["x y " * 4, "x y " * 4, "x"], [None, None, None])).collect()
    assert sorted((r["text"], len(r["runs"])) for r in rows) == [("x", 0), ("x y", 1), ("x y", 1)]
    assert collapse_runs(table(spark, [])).count() == 0


def test_a_very_long_text(spark):
    words = [str(i) for i in range(150_000)]
    words[70_000:130_000] = (words[70_000:85_000] * 4)
    row = collapse_runs(table(spark, [" ".join(words)])).first()
    assert [tuple(r) for r in row["runs"]] == [(70_000, 15_000, 60_000)]
    assert row["text"] == " ".join(words[:85_000] + words[130_000:])
