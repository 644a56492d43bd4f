"""Find and redact personal data: strict formats, and look-alikes accepted by boosted trees.

Strict patterns with their checks give the base spans. Looser generators propose more spans,
which may overlap. Boosted trees score each proposal by its format and its surroundings, and a
calibrated threshold selects which are added. They learn from the base spans, also as written in
formats that the strict patterns miss, and from their digits in formats that mean something else.
The work on documents is DataFrame expressions within each row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.common import bound, read
from tablework.llm.trees import BoostedTrees, fit_boosted_trees
from tablework.session import materialize

# Possessive repeats and the tests on preceding characters keep long runs linear; each pattern
# finds what its comment says, leftmost first and without overlaps.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # Four numbers joined by dots.
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    # 12 to 19 digits with at most one blank or hyphen between two, not part of a longer run.
    "card": r"[0-9](?<![0-9][0-9]|[0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    # A plus sign, then digits, blanks, brackets, dots and hyphens up to the last digit.
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "other"]
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PROPOSALS = {
    "numbers": r"[0-9](?<![0-9][0-9])[0-9 ().\-/]{6,}(?<=[0-9])",
    "digits": r"[0-9](?<![0-9][0-9])[0-9]{6,}+",
    "address": r"(?:\G|(?<![^\s@]))[^\s@]++@[^\s@]{2,}+",
}
NEEDED = {"email": "@", "address": "@", "phone": "+", "ip": "."}
LEARNED_TEXTS = 20_000
PRECISION = 0.98
SPAN = "struct<start:int,end:int,kind:int,value:string,before:string,after:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check(kind: str) -> Callable[[Column], Column]:
    """The check that a match of a strict pattern must pass."""
    def valid(span: Column) -> Column:
        value = span["value"]
        if kind == "ip":
            return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
        if kind == "card":
            return F.call_function("luhn_check", _digits(value))
        if kind == "phone":
            return F.length(_digits(value)).between(9, 15)
        return F.lit(True)

    return valid


def _matches(text: Column, pattern: str, kind: int, needed: str | None) -> Column:
    """All matches with their code-point positions and a few characters around them.

    The text between the matches gives the positions: each match starts after all that precedes.
    """
    def located(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

        def add(state: Column, i: Column) -> Column:
            gap, value = F.get(parts["gaps"], i), F.get(parts["found"], i)
            first = state["at"] + F.length(gap)
            last = first + F.length(value)
            span = F.struct(first.alias("start"), last.alias("end"), F.lit(kind).alias("kind"),
                            value.alias("value"), F.right(gap, F.lit(16)).alias("before"),
                            F.left(F.get(parts["gaps"], i + 1), F.lit(4)).alias("after"))
            return F.struct(last.alias("at"), F.concat(state["spans"], F.array(span))
                            .alias("spans"))

        places = F.sequence(F.lit(0), F.size(parts["found"]) - 1)
        return F.when(F.size(parts["found"]) > 0, F.aggregate(places, start, add)["spans"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                     F.split(text, pattern, -1).alias("gaps"))
    found = bound(parts, located)
    if needed:
        found = F.when(F.contains(text, F.lit(needed)), found)
    return F.coalesce(found, F.array().cast(f"array<{SPAN}>"))


def strict_spans(text: Column) -> Column:
    """The base spans of all kinds by start, then kind."""
    found = [F.filter(_matches(text, pattern, number, NEEDED.get(kind)), _check(kind))
             for number, (kind, pattern) in enumerate(PATTERNS.items())]
    return F.concat(*found)


def proposed_spans(text: Column) -> Column:
    """Spans that might be personal data, from all generators; they may overlap."""
    return F.concat(*[_matches(text, pattern, len(PATTERNS), NEEDED.get(name))
                      for name, pattern in PROPOSALS.items()])


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a span as numbers."""
    value = span["value"]

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")).cast("double")

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    return {
        "length": F.length(value).cast("double"), "digits": count("[^0-9]"),
        "groups": F.size(F.split(value, "[^0-9]+")).cast("double"), "dots": count("[^.]"),
        "dashes": count("[^-]"), "blanks": count("[^ ]"), "brackets": count("[^()]"),
        "letters": count("[^A-Za-z]"), "checksum": flag(F.length(_digits(value)).between(12, 19)
                         & F.call_function("luhn_check", _digits(value))),
        "bytes": flag(value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "domain": flag(value.rlike(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")),
        "after_plus": flag(span["before"].endswith("+")),
        "after_letter": flag(span["before"].rlike(r"[\p{L}\p{N}_]$")),
        "before_letter": flag(span["after"].rlike(r"^[\p{L}\p{N}_]")),
        "hint": flag(span["before"].rlike(r"(?i)(?:tel|phone|call|fax|mail|card|ip|contact)\W*$")),
    }


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _rewritten(span: Column) -> Column:
    """A base span in other formats, each with whether it is still personal.

    Digits as a date, an amount, an order number or a number without a checksum are not, nor is an
    address without a domain.
    """
    digits = _digits(span["value"])
    local = F.right(digits, F.lit(10))

    def part(text: Column, start: int, length: int) -> Column:
        return F.substr(text, F.lit(start), F.lit(length))

    def written(personal: bool, *pieces: Column | str, before: str = "") -> Column:
        value = F.concat(*[F.lit(p) if isinstance(p, str) else p for p in pieces])
        return F.struct(F.struct(
            span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"),
            value.alias("value"), F.concat(span["before"], F.lit(before)).alias("before"),
            span["after"].alias("after")).alias("span"), F.lit(personal).alias("personal"))

    area, middle, end = part(local, 1, 3), part(local, 4, 3), part(local, 7, 4)
    phones = [written(True, area, ") ", middle, "-", end, before="("),
              *[written(True, area, x, middle, x, end) for x in "-. "],
              written(True, "1-", area, "-", middle, "-", end)]
    fours = [part(digits, i, 4) for i in (1, 5, 9, 13)]
    cards = [written(True, fours[0], x, fours[1], x, fours[2], x, fours[3]) for x in (".", "/")]
    spoilt = F.concat(F.left(digits, F.length(digits) - 1), F.pmod(
        F.right(digits, F.lit(1)).cast("int") + 5, F.lit(10)).cast("string"))
    year, month, day = (F.concat(F.lit(x), part(local, i, n)) for x, i, n in (
        ("20", 9, 2), ("0", 8, 1), ("1", 7, 1)))
    others = [written(False, spoilt), written(False, local), written(False, year, "-", month, "-", day),
              written(False, day, ".", month, ".", year), written(False, day, "/", month, "/", year),
              written(False, year, "-", F.lit("000"), part(local, 1, 6)),
              written(False, year, "-", month, "-", day, " ", part(local, 1, 2)),
              written(False, part(local, 1, 1), ".", part(local, 2, 3), ".", middle),
              written(False, area, ".", middle, ".", part(local, 7, 3))]
    none = F.array().cast(f"array<struct<span:{SPAN},personal:boolean>>")
    kinds = list(PATTERNS)
    return (F.when(span["kind"] == kinds.index("phone"), F.array(*phones, *others[1:]))
            .when((span["kind"] == kinds.index("card")) & (F.length(digits) == 16),
                  F.array(*cards, *others))
            .when(span["kind"] == kinds.index("email"), F.array(written(False, F.regexp_extract(
                span["value"], "^[^@]+@[^@.]+", 0)))).otherwise(none))


def learn_selection(docs: DataFrame, most: int = LEARNED_TEXTS) -> tuple[BoostedTrees, float]:
    """Trees that score proposals, and the least score at which they are nearly always right.

    The trees learn from at most about ``most`` texts, and three quarters of all, chosen by hash:
    a proposal that overlaps a base span counts as personal data if it nearly coincides with it.
    Base spans also come in other formats, see :func:`_rewritten`. All other texts
    calibrate the threshold: the lowest one with ``PRECISION`` above it. Only the counts of their
    score bins are collected. Without such a threshold nothing is selected.
    """
    part = min(0.75, most / max(docs.count(), 1))
    text = F.coalesce("text", F.lit(""))
    learns = F.shiftrightunsigned(F.xxhash64("text"), 11) * 2.0 ** -53 < part
    texts = docs.select(text.alias("text"))

    def same(span: Column, base: Column) -> Column:
        shared = F.least(span["end"], base["end"]) - F.greatest(span["start"], base["start"])
        return shared >= 0.8 * (F.greatest(span["end"], base["end"])
                                - F.least(span["start"], base["start"]))

    names = list(_features(F.col("span")))

    def measured(part: DataFrame) -> DataFrame:
        found = part.select(strict_spans(F.col("text")).alias("base"),
                            proposed_spans(F.col("text")).alias("more"))
        # What overlaps no base span may be personal or not, so nothing is learned from it.
        known = F.filter("more", lambda s: F.exists("base", lambda b: _overlap(s, b)))
        judged = F.transform(known, lambda s: F.struct(s.alias("span"), F.exists(
            "base", lambda b: same(s, b)).alias("personal")))
        spans = found.select(F.inline(F.concat(judged, F.flatten(F.transform(
            "base", _rewritten)))))
        return spans.select(
            F.col("personal").cast("int").alias("personal"),
            *[value.alias(name) for name, value in _features(F.col("span")).items()])

    trees = fit_boosted_trees(materialize(measured(texts.where(learns))), names, "personal",
                              rounds=12, tree_depth=3)
    bins = (measured(texts.where(~learns)).groupBy(
        F.floor(trees.expression([F.col(n) for n in names]) * 100).alias("bin"))
        .agg(F.sum("personal").alias("right"), F.count(F.lit(1)).alias("n")).collect())
    threshold, right, count = 2.0, 0, 0
    for row in sorted(bins, key=lambda r: -r["bin"]):
        right, count = right + row["right"], count + row["n"]
        if right >= PRECISION * count:
            threshold = row["bin"] / 100
    return trees, max(threshold, 0.5)


def _selected(base: Column, proposals: Column, trees: BoostedTrees, threshold: float) -> Column:
    """Proposals apart from the base spans that score high enough; the best of overlapping ones."""
    free = F.filter(proposals, lambda s: ~F.exists(base, lambda b: _overlap(s, b)))
    measured = F.transform(free, lambda s: F.struct(
        s.alias("span"), F.struct(*[v.alias(k) for k, v in _features(s).items()]).alias("x")))
    names = list(_features(F.col("_")))
    scored = F.transform(measured, lambda m: F.struct(
        m["span"].alias("span"), trees.expression([m["x"][n] for n in names]).alias("score")))

    def best(good: Column) -> Column:
        def beaten(s: Column) -> Column:
            return F.exists(good, lambda o: _overlap(s["span"], o["span"]) & (
                (o["score"] > s["score"]) | (o["score"] == s["score"])
                & (F.struct(o["span"]["start"], -o["span"]["end"])
                   < F.struct(s["span"]["start"], -s["span"]["end"]))))

        return F.array_distinct(F.transform(F.filter(good, lambda s: ~beaten(s)),
                                            lambda s: s["span"]))

    return bound(F.filter(scored, lambda s: s["score"] >= threshold), best)


def _sorted(spans: Column) -> Column:
    """Start, kind and end of the spans in this order."""
    return F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))


def find_personal_data(docs: DataFrame, most: int = LEARNED_TEXTS) -> DataFrame:
    """Add ``base`` and ``spans`` to the documents: strict spans, and those with selected ones.

    Both are arrays of (start, kind, end) by start, then kind; positions count code points, the
    end is exclusive, and kind is an index into :data:`KINDS`. A null text is read as empty.
    Columns of these names are replaced.
    """
    trees, threshold = learn_selection(docs.select("text"), most)

    def both(text: Column) -> Column:
        return bound(F.struct(strict_spans(text).alias("base"), proposed_spans(text).alias("more")),
                     lambda s: F.struct(_sorted(s["base"]).alias("base"), _sorted(F.concat(
                         s["base"], _selected(s["base"], s["more"], trees, threshold)))
                         .alias("spans")))

    kept = docs.drop("base", "spans")
    rows = kept.select(F.struct(*kept.columns).alias("row"), bound(
        F.coalesce("text", F.lit("")), both).alias("found"))
    return rows.select("row.*", "found.base", "found.spans")


def redact(docs: DataFrame, most: int = LEARNED_TEXTS) -> DataFrame:
    """Replace each found span in ``text`` by its kind in square brackets.

    Overlapping spans become one, named by the first. Other columns stay as they are.
    """
    found = find_personal_data(docs.select("text", F.struct(*docs.columns).alias("_row")), most)
    labels = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"),
                          F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["start"] < F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))

    def pieces(spans: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
            return F.concat(F.substr("text", start + 1, span["start"] - start),
                            F.get(labels, span["kind"]))

        end = F.get(spans, F.size(spans) - 1)["end"]
        return F.concat(F.array_join(F.transform(spans, piece), ""),
                        F.substr("text", end + 1))

    text = F.when(F.size("spans") > 0, bound(F.aggregate("spans", none, merge), pieces)).otherwise(
        F.col("text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c)
                          for c in docs.columns])


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document of the corpus: counts by kind and all spans."""
    names = F.array(*map(F.lit, KINDS))
    found = find_personal_data(read(spark, folder, "documents", "doc_id", "text"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id", *[F.size(F.filter("base", count(number))).cast("long").alias(f"n_{kind}")
                    for number, kind in enumerate(PATTERNS)],
        F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
