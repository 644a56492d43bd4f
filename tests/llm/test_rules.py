"""Quality rules, compared with plain Python on texts made up for the test."""

import random
import re

import pytest

from tablework.llm.rules import Rule, judge

DOCS = "doc_id long, text string, counts string, failed int, kept int, n_words int"


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the job uses itself."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "c", 1, 2, 3) for i, t in zip(ids, texts)], DOCS)


def invented(seed):
    """Texts of few different words, with repeated lines, symbols and odd white space."""
    draw = random.Random(seed)
    words = ["the", "und", "É b", "a#b", "$$", "NOT", "word", "x|y"]
    texts = []
    for _ in range(60):
        lines = [" ".join(draw.choices(words, k=draw.randint(0, 12))) for _ in range(5)]
        texts.append(draw.choice(["\n", "\n\n", "\x0b"]).join(draw.choices(lines, k=7)))
    return [*texts, None, "", " \n\t ", "one", "a b c d e f g h " * 3, "long text " * 50_000]


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1
                for i in places for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "n_stop_words": sum(w in ("the", "und") for w in words),
            "n_capital_words": words.count("NOT")}


@pytest.mark.parametrize("seed", [1, 2])
def test_counts_equal_plain_python(spark, seed):
    texts = invented(seed)
    rows = judge(table(spark, texts), stop_words=["the", "und"]).collect()
    assert {r["doc_id"]: r["counts"].asDict() for r in rows} == {
        i: counted(t) for i, t in enumerate(texts)}


def test_limits_are_inclusive_and_named_in_order(spark):
    rules = [Rule("few", "n_words", least=2), Rule("symbols", "n_symbols", "n_words", most=50),
             Rule("long", "word_chars", "n_words", least=100, most=300)]
    rows = judge(table(spark, ["abc", "abc #bc", "## abcdef", None], [1, 1, None, None]),
                 rules).collect()
    assert [(r["doc_id"], r["failed"], r["kept"]) for r in rows] == [
        (1, ["few"], False), (1, [], True), (None, ["symbols", "long"], False),
        (None, ["few"], False)]
    assert all(r["kept"] for r in judge(table(spark, ["", "x"]), []).collect())
    assert judge(table(spark, [])).count() == 0


def test_prose_stays_and_junk_goes(spark):
    # Made up for the test: prose in two languages, a list, shouting and symbols.
    prose = ("The mill by the river was built in a year of floods, and it has stood there "
             "since. On some days the wheel still turns for visitors who come to see it.")
    german = ("Die Mühle am Fluss wurde in einem Jahr der Fluten gebaut und steht noch heute "
              "dort. An manchen Tagen dreht sich das Rad für die Gäste, die es sehen wollen.")
    junk = [" | ".join(["offer", "price", "stock", "order"] * 9), prose.upper(),
            " ".join(w + "$$$" for w in prose.split()), "again and " * 30]
    rows = judge(table(spark, [prose, german, *junk])).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True, True, False, False, False, False]
