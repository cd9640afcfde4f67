"""The hash tree against one built level by level in a single list."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scorewright.llm import manifest as tree
from tests.llm.odd_rows import documents, odd_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def siblings(nodes, k):
    found = []
    while len(nodes) > 1:
        run = k - k % 3
        found += [n for j, n in enumerate(nodes[run:run + 3], run) if j != k]
        nodes, k = [digest(*nodes[j:j + 3]) for j in range(0, len(nodes), 3)], k // 3
    return found


def expected(rows, now):
    """``rows`` of (doc_id, source, lang, n_chars, text); ``now`` changes a text."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources]
    leaves = [[leaf(*r) for r in group] for group in groups]
    tops = [root_of(nodes) for nodes in leaves]
    found = {}
    for g, group in enumerate(groups):
        for k, row in enumerate(group):
            changed = [*leaves[g][:k], leaf(*row[:4], now(row[4])), *leaves[g][k + 1:]]
            folded = root_of([*tops[:g], root_of(changed), *tops[g + 1:]])
            proof = digest(*siblings(leaves[g], k), *siblings(tops, g))
            found[row[0]] = (leaves[g][k], tops[g], root_of(tops), proof, folded, folded == root_of(tops))
    return found


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_versions_equal_trees_built_anew(spark, levels):
    sizes = {None: 2, "": 1, "a": 29, "b": 3, "é": 4, "z": 10}
    rows, doc_id = [], 100
    for source, size in sizes.items():
        for k in range(size):
            doc_id -= 1
            rows.append((doc_id, source, None if k % 4 == 0 else "en", k, None if k % 5 == 1 else f"made-up\ntext {k % 3}"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = tree.manifest(docs, now={"text": F.replace("text", F.lit("\n"), F.lit(""))}, levels=levels).collect()
    want = expected(rows, lambda text: text and text.replace("\n", ""))
    assert {r.doc_id: tuple(r)[1:7] for r in got} == want
    assert all((r.copied is None) == r.verified for r in got)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = tree.manifest(docs).collect()
    assert len(got) == docs.count() and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert tree.manifest(documents(spark, []).where("false")).count() == 0
