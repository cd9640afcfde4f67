"""Languages, secrets, page text, packing and the pipeline, on rows made up here."""

from __future__ import annotations

import os
import random
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from scorewright.llm import language_id, packing, page_text, secret_scan
from tests.conftest import data_dir
from tests.llm.odd_rows import documents, odd_documents


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = language_id.language_of_documents(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 150
    assert sum(r.lang == r.lang_pred for r in got) / len(got) >= 0.98


@pytest.fixture(scope="module")
def two_languages(spark):
    # Made-up training texts: two languages that share the alphabet, one with its own.
    texts = {"xa": "the thing with that other weather", "xb": "que los niños comen una manzana", "xc": "привет как дела сегодня"}
    return language_id.fit(documents(spark, [(i, texts[lang] * 5, lang) for i, lang in enumerate(list(texts) * 4)]))


def test_spans_of_mixed_text(spark, two_languages):
    text = "the weather with that thing " * 6 + "los niños comen una manzana " * 6 + "как дела"
    row = language_id.identify(documents(spark, [(1, text)]), two_languages).first()
    assert [(s.lang, s.start, s.end) for s in row.spans] == [("xa", 0, 30), ("xb", 30, 60), ("xc", 60, 62)]


def test_one_language_agrees_with_viterbi():
    scores = np.random.default_rng(1).normal(0, 3, (300, 12, 3))
    for words in scores:
        single = language_id.one_language(words, 6.0)
        path = language_id.viterbi(words, 6.0)
        assert single is None or (path == single).all()


def test_languages_of_odd_texts(spark, two_languages):
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd_documents(spark), two_languages).collect()}
    assert got[1] == got[2] == got[3] == got[6] == ("und", 0.0)
    assert got[7] == ("xa", 0.0) and 0 < got[4][1] <= 1
    nothing = language_id.fit(documents(spark, []))
    assert language_id.identify(documents(spark, [(1, "words")]), nothing).first().lang_pred == "und"
    assert language_id.identify(documents(spark, []), two_languages).count() == 0


def test_secrets(spark):
    # Made-up credentials.
    pick = random.Random(4)
    drawn = ["".join(pick.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    texts = ['password = "hunter22" é token: abc', "password: token:abcdef", "AKIA" + "A1B2C3D4E5F6G7H8", "x" * 9 + "0123456789abcdef" * 2, None,
             "see Some-Long-Path-Of-Words-2024 and zzzzzzzzzzzzzzzzzzzz1111111111111111Z", *[f"key {d}." for d in drawn]]
    got = [r for r in sorted(secret_scan.secret_scan(documents(spark, list(enumerate(texts)))).collect())]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in got[:6]] == [(1, 0, 0), (0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert [r.spans for r in got[:6]] == ["assign:0:20", "", "access:0:20", "hex:9:41", "", ""]
    assert sum(r.spans == "random:4:44" for r in got[6:]) >= 58
    assert secret_scan.secret_scan(odd_documents(spark)).count() == 11
    assert secret_scan.secret_scan(documents(spark, [])).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a>
</li></ul></nav><div class="cookie-notice"><p>We use cookies, please agree.</p></div><main><h1>Fish &amp;  chips</h1><p>First <b>bold</b>
 words, and a few more of them to read.<p>Second one, unclosed, with some text.<script>var a = "<p>no</p>";</script></main>
<div class="comments"><p>I liked it, said a reader of this page.</p></div><footer>&copy; 2020 Somebody, all of it.</footer></body></html>"""


def test_main_text(spark):
    table = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<", "x"), (4, "u", '<a "' * 500, "x")],
                                  "page_id long, url string, html string, text string")
    trees = page_text.fit(spark)
    got = {r.page_id: r for r in page_text.main_text(table, trees).collect()}
    want = "Fish & chips\nFirst bold words, and a few more of them to read.\nSecond one, unclosed, with some text."
    assert (got[1].text, got[1].n_chars) == (want, len(want))
    assert got[2].text == got[3].text == ""
    assert page_text.main_text(table.limit(0), trees).count() == 0


def layouts() -> list[str]:
    """Made-up pages of one article in ten layouts, with other parts around and inside it."""
    title, body = "<h1>How rivers bend</h1>", ("<p>Water cuts the outer bank, and it drops sand on the inner one.</p>"
                                               "<p>Over many years, the bend grows until the river cuts through it.</p>")
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul>'
    talk = '<div class="comment"><b>Ann</b><p>I grew up by such a river, thank you.</p></div>'
    foot = "<footer><p>All rights reserved, the river company.</p></footer>"
    side = f'<aside class="sidebar"><h3>Read more</h3>{menu}</aside>'
    return [
        f"<nav>{menu}</nav><article class='post has-sidebar'>{title}{body}</article>{side}{foot}",
        f"<nav>{menu}</nav><article class='post comments-open'>{title}{body}</article><section id='comments'>{talk}</section>{foot}",
        f"<header><a href='/'>River site</a>{menu}</header><article><header>{title}</header>{body}</article>{foot}",
        f"<div id='navbar'>{menu}</div><div class='content sidebar-right'>{title}{body}</div><div class='sidebar'>{menu}</div>{foot}",
        f"<div class='menu'>{menu}</div><main class='layout with-ads'>{title}{body}<div class='ads'>Buy boats, cheap.</div></main>{foot}",
        f"<header>{menu}</header><main><article class='entry'>{title}{body}</article>{side}</main>{foot}",
        f"<div class='cookie-notice'><p>We use cookies, please agree.</p></div><div class='c1'><div class='c2'>{title}{body}</div></div>{foot}",
        f"<nav>{menu}</nav><section class='story no-comments'>{title}{body}</section><form><label>Your mail</label><input></form>{foot}",
        f"<div class='page nav-open'><nav>{menu}</nav><div class='post'>{title}{body}</div><div class='comments'>{talk}{talk}</div>{foot}</div>",
        f"<table><tr><td>{menu}</td><td class='text'>{title}{body}</td></tr></table>{foot}",
    ]


def test_articles_of_ten_layouts(spark):
    table = spark.createDataFrame([(i, "u", f"<html><body>{page}</body></html>") for i, page in enumerate(layouts())], "page_id long, url string, html string")
    want = ("How rivers bend\nWater cuts the outer bank, and it drops sand on the inner one.\n"
            "Over many years, the bend grows until the river cuts through it.")
    assert {r.page_id: r.text for r in page_text.main_text(table).collect()} == dict.fromkeys(range(10), want)


def test_kept_elements_have_kept_parents():
    pick = np.random.default_rng(2)
    parents = [-1, *(int(pick.integers(0, i)) for i in range(1, 9))]
    chance = pick.random(9)
    choices = [(True, *(bool(n >> k & 1) for k in range(8))) for n in range(2**8)]
    allowed = [c for c in choices if all(not c[i] or c[parents[i]] for i in range(1, 9))]
    best = max(allowed, key=lambda c: np.log(np.where(c, chance, 1 - chance)).sum())
    assert tuple(page_text.consistent(parents, chance)) == best


def test_packing(spark):
    from tokenizers import Tokenizer

    pick = random.Random(5)
    rows = [(i, " ".join(pick.choices(["Some", "words,", "naïve", "x1y2", "don't"], k=pick.choice((3, 80, 400, 2000))))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, "a\tb c <|endoftext|> d\n"), (500, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    want = []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(i, k // 2048, k, len(ids[k: k + 2048]), zlib.crc32(np.array(ids[k: k + 2048], "<u4").tobytes())) for k in range(0, len(ids), 2048)]
    got = packing.pack(documents(spark, rows)).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for pieces in bins.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert len(bins) <= -(-sum(row[3] for row in want) // 2048) + 1
    assert packing.pack(documents(spark, [])).count() == 0
    assert packing.pack(odd_documents(spark)).where("piece = 0").count() == 11


def test_crossover_keeps_every_piece():
    lengths = np.random.default_rng(1).integers(300, 1200, 200)
    packer = packing.Packer(lengths, 2048, seed=3)
    mother, father = (packer.best_fit(np.full(200, -1), packer.by_length(np.arange(200), jitter)) for jitter in (0.0, 0.5))
    for _ in range(20):
        child = packer.crossover(mother, father)
        assert (child >= 0).all() and packer.fills(child).max() <= 2048
        mother = child


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir("sf0.001"))
        assert kept.schema == docs.schema or kept.columns == docs.columns, name
        assert kept.count() > 0.7 * docs.count()
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 100


def test_words_are_letters_and_marks(two_languages, spark):
    assert language_id.WORD.findall("हिन्दी, a½b ①② x1") == ["हिन्दी", "a", "b", "x"]
    got = language_id.identify(documents(spark, [(1, "½ ①② ٣"), (2, "123 _ -")]), two_languages).collect()
    assert {r.lang_pred for r in got} == {"und"}


def test_ids_of_random_words_equal_the_tokenizer():
    """Made-up words of any letters and marks, each with punctuation that some letters hold on to."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    whole, known, pick = Tokenizer.from_file(file), packing.encoder(file), random.Random(2)
    letters = [chr(c) for c in range(0x21, 0x2500) if chr(c).isprintable()] + ["İ", "ẞ", "ŉ", "ﬁ", "漢"]
    for _ in range(4000):
        text = " ".join("".join(pick.choices(letters, k=pick.randrange(1, 5))) + pick.choice([".", ",", "", "a."]) for _ in range(3)) + " İ. İ, Iİ."
        assert np.frombuffer(packing.token_ids(text, known), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_repeated_rows_fill_no_sequence_too_far(spark):
    docs = documents(spark, [(1, "made up words " * 90), (2, "others " * 150)]).crossJoin(spark.range(9000)).drop("id")
    fills = packing.pack(docs).groupBy("sequence_id").agg({"length": "sum"}).toDF("id", "n")
    assert fills.agg({"n": "max"}).first()[0] <= packing.SEQUENCE
