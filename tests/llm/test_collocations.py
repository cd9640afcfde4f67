"""Frequent phrases and their scores against a count of every phrase in one dictionary."""

from __future__ import annotations

import random
import re
from collections import Counter

from scorewright.llm import collocations as col
from tests.llm.odd_rows import documents, odd_documents


def expected(rows, support, best):
    """``rows`` of (text, lang)."""
    found = {}
    for text, lang in rows:
        f = found.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 6):
                f.update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= support}
        inside = {}
        for p, c in frequent.items():
            for size in range(2, len(p)):
                for k in range(len(p) - size + 1):
                    inside[p[k:k + size]] = max(inside.get(p[k:k + size], 0), c)
        scored = []
        for p, a in frequent.items():
            if inside.get(p, 0) < a:
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_random_texts_equal_full_count(spark):
    """Made-up texts from few words, so that phrases repeat, overlap themselves and tie."""
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "É", "new", "york", "x", "x", "a-b", "\u00a0", "rare%d"]
    rows = []
    for k in range(600):
        text = "".join(rng.choice(words).replace("%d", str(k)) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "! "]) for _ in range(rng.randrange(80)))
        rows.append((k, text, rng.choice(["en", "en", "fr", None])))
    docs = documents(spark, rows).repartition(9)
    want = expected([(t, lang) for _, t, lang in rows], 20, 150)
    assert len(want) > 200
    assert sorted(tuple(r) for r in col.collocations(docs, support=20, best=150).collect()) == want


def test_large_products_are_exact(spark):
    """Counts whose product passes 64 bits."""
    big = spark.sql("select cast(1000 as decimal(4,0)) * cast(3000000000001L as decimal(16,0)) * cast(90000000000007L as decimal(18,0))"
                    " div (cast(30000000000011L as decimal(19,0)) * cast(3000000000001L as decimal(19,0))) as score").first()
    assert big.score == 1000 * 3000000000001 * 90000000000007 // (30000000000011 * 3000000000001)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(tuple(r) for r in col.collocations(docs, support=2).collect()) == expected(rows, 2, 2000)
    assert col.collocations(documents(spark, []).where("false")).count() == 0
