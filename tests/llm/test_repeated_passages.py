"""Repeated passages against a search for every window in a set."""

from __future__ import annotations

import random
from hashlib import sha256

from scorewright.llm import repeated_passages as passages
from tests.llm.odd_rows import documents, odd_documents


def expected(rows):
    seen, found = set(), {}
    for doc_id in sorted({r[0] for r in rows}):
        own = set()
        for text in [(t or "").encode() for i, t in rows if i == doc_id]:
            gone = bytearray(len(text))
            for k in range(len(text) - passages.WINDOW + 1):
                window = text[k:k + passages.WINDOW]
                own.add(window)
                if window in seen:
                    gone[k:k + passages.WINDOW] = b"\1" * passages.WINDOW
            kept = bytes(c for c, g in zip(text, gone) if not g)
            spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
            found.setdefault(doc_id, []).append((len(text), sum(gone), spans, sha256(kept).hexdigest()))
        seen |= own
    return {k: sorted(v) for k, v in found.items()}


def found(docs):
    got = {}
    for r in passages.without_repeated_passages(docs).collect():
        assert sha256(r.kept).hexdigest() == r.kept_sha256 and len(r.kept) == r.n_bytes - r.n_removed
        got.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256))
    return {k: sorted(v) for k, v in got.items()}


def test_random_texts_equal_search_of_every_window(spark):
    """Made-up texts over few letters, with shared passages of lengths around the limit, runs of one
    letter and periods, dealt over several tasks."""
    rng = random.Random(5)
    shared = ["".join(rng.choices("abcdé", k=n)) for n in (30, 48, 49, 50, 51, 52, 75, 120, 400)]
    shared += ["x" * 200, "ab" * 90, "", " " * 60]
    rows = []
    for doc_id in range(400):
        parts = []
        for _ in range(rng.randrange(6)):
            piece = rng.choice(shared)
            cut = rng.randrange(len(piece) // 3 + 1)
            parts += [piece[cut:], "".join(rng.choices("abcdé", k=rng.randrange(60)))]
        rows.append((doc_id * 7 % 400, "".join(parts)))
    rows += [(900, rows[3][1]), (901, None), (902, "")]
    docs = documents(spark, rows).repartition(7)
    assert found(docs) == expected(rows)


def test_parts_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(passages, "PART", 70)
    text = "".join(random.Random(1).choices("abcdefgh", k=500)).encode()
    parts = [t for held in passages._slices(iter([passages.pa.RecordBatch.from_pylist([{"id": 1, "copy": 0, "text": text}])])) for t in held]
    windows = [part[k:k + 50] for _, _, _, part in parts for k in range(len(part) - 49)]
    assert windows == [text[k:k + 50] for k in range(451)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    got = found(docs)
    # Documents 4 and 5 hold the same very long text.
    assert [got[4][0][1], got[5][0][1]] == [0, got[5][0][0]]
    rows = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id not in (4, 5)]
    assert {k: v for k, v in got.items() if k not in (4, 5)} == expected(rows)
    assert passages.without_repeated_passages(documents(spark, []).where("false")).count() == 0
