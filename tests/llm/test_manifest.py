"""The manifest against a Merkle tree built in plain Python, with nulls, ties and small tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from rebuy.llm import manifest

FIELDS = "doc_id long, source string, lang string, n_chars long, text string, extra string"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text))


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root, and for each node the siblings (before, after) on its way there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
        for run in runs:
            for j in run:
                for i in below[j]:
                    paths[i].append((nodes[run[0]:j], nodes[j + 1:run[-1] + 1]))
        nodes, below = [digest(nodes[r[0]:r[-1] + 1]) for r in runs], [sum((below[j] for j in r), []) for r in runs]
    return nodes[0], paths


def expected(rows) -> set:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    trees = [tree([leaf(r, r[4]) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    out = set()
    for group, (subroot, paths), top in zip(groups, trees, above, strict=True):
        for row, path in zip(group, paths, strict=True):
            tampered = row[4] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            folded = leaf(row, "".join(c.lower() if c.isascii() else c for c in row[4]) if tampered else row[4])
            for before, after in path + top:
                folded = digest([*before, folded, *after])
            proof = digest(x for before, after in path + top for x in before + after)
            out.add((row[0], leaf(row, row[4]), subroot, root, proof, folded, folded == root))
    return out


@pytest.mark.parametrize("n", [1, 2, 17, 300])
def test_equals_a_tree_in_plain_python(spark, n):
    # A hot source, one document alone in its source, nulls in every column but the id, and an upper-case letter outside ASCII.
    rows = [(i, None if i % 11 == 5 else "lone" if i == 7 else "b" if i % 9 == 1 else "a", "en" if i % 3 else None, None if i % 4 == 0 else i,
             None if i % 13 == 2 else "" if i % 13 == 3 else f"Ärger Über Text {i}", "x") for i in range(n)]
    spark.conf.set("spark.sql.cteRecursionRowLimit", "5")
    found = {tuple(r) for r in manifest.tampering_report(spark.createDataFrame(rows, FIELDS)).collect()}
    spark.conf.unset("spark.sql.cteRecursionRowLimit")
    assert found == expected(rows)


def test_repeated_ids_and_an_empty_table(spark):
    rows = [(1, "a", "en", 1, "One", None), (1, "a", "en", 1, "One", None), (1, "a", "en", 1, "Two", None), (None, "a", None, None, None, None)]
    found = manifest.tampering_report(spark.createDataFrame(rows, FIELDS)).collect()
    assert len(found) == 4 and all(r["verified"] for r in found) and len({r["leaf"] for r in found}) == 3
    assert manifest.tampering_report(spark.createDataFrame([], FIELDS)).count() == 0
