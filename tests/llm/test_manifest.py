"""Hash trees over invented records, compared with a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablework.llm.manifest import audit, record_digest

RECORDS = "doc_id long, source string, leaf string, found string, tree int, block int, size int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root over the nodes, and the siblings before and after each node and its ancestors."""
    paths = [[] for _ in nodes]
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            first = i - i % 16
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 16])))
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        place = [i // 16 for i in place]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([r[2] for r in groups[s]]) for s in sources]
    root, upper = climb([subroot for subroot, _ in trees])
    out = []
    for source, (subroot, paths), above in zip(sources, trees, upper):
        for row, path in zip(groups[source], paths):
            folded = row[3] or ""
            for before, after in path + above:
                folded = digest(before + folded + after)
            proof = digest("".join(a + b for a, b in path + above))
            out.append((row[0], row[2], subroot, root, proof, folded, folded == root))
    return out


def made_up(sizes):
    """Records per source; every fifth has changed since its digest was taken."""
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            leaf = digest(f"{source}{i}")
            rows.append((i * 7 % 10007, source, leaf, digest("other") if i % 5 == 0 else leaf))
    return rows


def ordered(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 17, "é": 1, "": 3}, {"hot": 9000, "b": 4096, "c": 2},
    {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_trees_and_proofs_equal_a_plain_version(spark, sizes):
    rows = made_up(sizes)
    table = spark.createDataFrame([r + (1, 2, 3) for r in rows], RECORDS).repartition(5)
    got = [tuple(r) for r in audit(table).collect()]
    assert ordered(got) == ordered(expected(rows))


def test_odd_records(spark):
    rows = [(None, "a", digest("1"), None), (None, "a", digest("1"), digest("1")),
            (3, "a", digest("2"), digest("2")), (3, "a", digest("2"), digest("2"))]
    table = spark.createDataFrame([r + (1, 2, 3) for r in rows], RECORDS)
    got = [tuple(r) for r in audit(table).collect()]
    assert ordered(r[:5] for r in got) == ordered(r[:5] for r in expected(rows))
    assert sum(r[-1] for r in got) == 3
    assert audit(table.limit(0)).count() == 0


def test_record_digests_keep_values_apart(spark):
    rows = spark.createDataFrame([(1, "ab", "c"), (1, "a", "bc"), (1, None, "é"), (1, "-", "é")],
                                 "n long, x string, y string")
    got = [r[0] for r in rows.select(record_digest([F.col(c) for c in "nxy"])).collect()]
    assert got == [digest("1:12:ab1:c"), digest("1:11:a2:bc"), digest("1:1-2:é"),
                   digest("1:11:-2:é")]
