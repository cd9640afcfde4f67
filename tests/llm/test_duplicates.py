"""Near copies, repeated lines and benchmark leaks against brute force, on rows made up here."""

from __future__ import annotations

import random
import uuid
from collections import Counter

import pytest

from scorewright.llm import decontamination, graph, jaccard_join, line_dedup, similar, tables
from scorewright.llm.words import shingles
from tests.llm.odd_rows import documents, odd_documents


def prose(pick: random.Random, n: int) -> list[str]:
    return ["".join(pick.choices(["ba", "ko", "ti", "re", "su", "mi", "lo"], k=pick.randint(1, 4))) for _ in range(n)]


def near_copies(seed: int, groups: int, copies: int, edits: int) -> list[tuple[int, str]]:
    """Groups of texts that differ in a few words each, and texts like no other."""
    pick, texts = random.Random(seed), []
    for _ in range(groups):
        words = prose(pick, pick.randint(20, 120))
        for _ in range(copies):
            changed = list(words)
            for _ in range(pick.randint(0, edits)):
                changed[pick.randrange(len(changed))] = "changed" + str(pick.randint(0, 99))
            texts.append(" ".join(changed))
        texts.append(" ".join(prose(pick, 60)))
    return list(enumerate(texts))


def joined(nodes, links) -> dict:
    """The smallest node of each node's component."""
    root = {x: x for x in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in nodes}


def test_components(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(200, 260)] + [(pick.randrange(150), pick.randrange(150)) for _ in range(90)] + [(300, k) for k in range(301, 400)]
    got = {r.node: r.root for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = joined({x for link in links for x in link}, links)
    alone = {a for a, b in links if a == b} - {x for a, b in links if a != b for x in (a, b)}
    assert got == {x: root for x, root in want.items() if x not in alone}
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("few,chunk", [(64, 1024), (3, 7)])
def test_near_copies_equal_brute_force(spark, monkeypatch, few, chunk):
    monkeypatch.setattr(similar, "FEW", few)
    monkeypatch.setattr(similar.many_cells, "__defaults__", (chunk,))
    rows = near_copies(1, 12, 9, 4) + [(5000, None), (5001, ""), (5002, "a b"), (5003, "A  b"), (5004, "a b c")]
    rows += [(6000 + i, text) for i, text in rows[:8]]
    sets, texts = {i: set(shingles(t).tolist()) for i, t in rows}, {i: t or "" for i, t in rows}

    def similar_pair(a, b):
        common = len(sets[a] & sets[b])
        return texts[a] == texts[b] or common and common >= 0.8 * (len(sets[a]) + len(sets[b]) - common) - 1e-9

    links = [(a, b) for a in texts for b in texts if a < b and similar_pair(a, b)]
    counts, roots = Counter(x for link in links for x in link), joined(texts, links)
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.jaccard_join(documents(spark, rows)).collect()}
    assert got == {i: (roots[i], counts[i]) for i in texts}


def test_repeated_lines(spark):
    line = "This made-up footer line closes each of the pages, year after year."
    rows = [(1, f"first page\n{line}"), (2, f"{line}\nsecond page body"), (3, f"{line[:-1]}!\n\nthird"),
            (4, line.upper()), (5, None), (6, "short\nshort"), (7, f"{line}\n{line}\nkept as well, this one"),
            (8, "un.\n\n \n \nUn.\n\nun"), (9, "un.\nOne letter differs in this made-up line of sixty characters."),
            (10, "One letter differs in this made-up lime of sixty characters."), (11, "blank\n        \nlines\n        \n \t    \xa0")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.line_dedup(documents(spark, rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second page body", 1), 3: ("\nthird", 1), 4: ("", 1), 5: (None, 0), 6: ("short", 1),
                   7: ("kept as well, this one", 2), 8: ("un.\n\n \n \n\nun", 1), 9: (rows[8][1][4:], 1), 10: ("", 1), 11: (rows[10][1], 0)}


def test_repeated_lines_equal_brute_force(spark):
    rows = near_copies(5, 10, 6, 2)
    grams = {i: {text[k: k + 5] for k in range(len(text) - 4)} for i, text in rows}
    links = [(a, b) for a in grams for b in grams if a < b and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    roots = joined(grams, links)
    got = {r.doc_id for r in line_dedup.line_dedup(documents(spark, rows)).where("lines_dropped = 0").collect()}
    assert got == set(roots.values())


@pytest.mark.parametrize("operator", [line_dedup.line_dedup, jaccard_join.jaccard_join])
def test_tables_between_steps_are_removed(spark, tmp_path, monkeypatch, operator):
    monkeypatch.setattr(tables, "work_folder", lambda _, *parts, fresh: str(tmp_path / f"{parts[-1]}-{uuid.uuid4().hex}"))
    found = operator(documents(spark, near_copies(7, 4, 4, 1)))
    assert len(list(tmp_path.iterdir())) == 1
    assert found.count() == 20


def distance(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_leaks_equal_brute_force(spark):
    pick = random.Random(9)
    items = [(k, " ".join(prose(pick, 14))) for k in range(6)] + [(90, "too short"), (91, None)]
    rows = []
    for k in range(40):
        item = list(items[k % 6][1])
        for _ in range(pick.choice((0, 2, 5, 8, 14, 30))):
            at = pick.randrange(len(item))
            item[at: at + 1] = pick.choice(([], ["x"], [item[at], "y"]))
        rows.append((k, " ".join(prose(pick, 12)) + "  " + "".join(item).upper() + "\n" + " ".join(prose(pick, 12))))
    found = decontamination.contaminated(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    want = {}
    for i, text in rows:
        for k, item in items[:6]:
            edits = distance(item, decontamination.normal(text))
            if edits <= int(len(item) * decontamination.ERRORS):
                want[i, k] = edits
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == want and len(want) > 15


def test_short_items_leak_as_whole_words(spark):
    items = [(1, "Who was  Orvane?"), (2, "red kel"), (3, " "), (4, "")]
    rows = [(1, "Quiz: who was Orvane?No."), (2, "A red kel."), (3, "a red kelp, a shred kel"), (4, "red\nKEL"), (5, "who was orvana?"), (6, None)]
    found = decontamination.contaminated(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 0, 1), (2, 2, 0, 1), (4, 2, 0, 1)]


def test_odd_and_empty_tables(spark):
    items = spark.createDataFrame([(1, "A made-up line that goes on for a while, without an end")], "item_id long, text string")
    odd = odd_documents(spark)
    assert line_dedup.line_dedup(odd).columns == [*odd.columns, "lines_dropped"]
    assert line_dedup.line_dedup(odd).count() == odd.count()
    assert jaccard_join.jaccard_join(odd.dropDuplicates(["doc_id"])).count() == odd.count() - 1
    assert {r.doc_id for r in decontamination.contaminated(odd, items).collect()} == {4, 5}
    empty = documents(spark, [])
    for result in (line_dedup.line_dedup(empty), jaccard_join.jaccard_join(empty), decontamination.contaminated(empty, items),
                   decontamination.contaminated(odd, items.limit(0))):
        assert result.count() == 0
