"""Credentials in texts: fixed formats, and tokens that look drawn at random."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import settled
from scorewright.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Alphabets of encoded random bytes, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
SHORTEST = 20  # characters below which the tests can't tell a random token from a word
TOKEN = re.compile(r"[A-Za-z0-9+/]{%d,}" % SHORTEST)
FALSE_DISCOVERY = 0.01
LENGTHS = (20, 28, 36, 48, 72, 120, 400)  # lower bounds of the length classes
STEPS = 20  # steps of p-values per power of ten


def encoding(token: str) -> str | None:
    """The narrowest alphabet that holds a token with both letters and digits."""
    used = set(token)
    if not (any(c.isdigit() for c in used) and any(c.isalpha() for c in used)):
        return None
    if used <= set("0123456789ABCDEF"):
        return "hex"
    return next((name for name, alphabet in ENCODINGS.items() if used <= set(alphabet)), None)


def _above(x: float, freedom: int) -> float:
    """Chance of a chi-squared value of ``x`` or more (Wilson and Hilferty's approximation)."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((x / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def _beyond(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str, name: str) -> float:
    """Chance that a token drawn evenly from its alphabet is as irregular as this one.

    Fisher's combination of three tests: chi-squared of the symbols' counts, the number of runs
    above and below the alphabet's middle, and the correlation of neighbouring symbols."""
    alphabet = ENCODINGS[name]
    place = {c: i for i, c in enumerate(alphabet)}
    codes = np.array([place[c if c in place else c.lower()] for c in token])
    n, cells = len(codes), min(len(alphabet), max(4, len(codes) // 5))
    counts = np.bincount(codes * cells // len(alphabet), minlength=cells)
    even = np.bincount(np.arange(len(alphabet)) * cells // len(alphabet), minlength=cells) * n / len(alphabet)
    uniform = _above(float(((counts - even) ** 2 / even).sum()), cells - 1)

    high = codes >= len(alphabet) / 2
    above, runs = int(high.sum()), 1 + int((high[1:] != high[:-1]).sum())
    expected = 1 + 2 * above * (n - above) / n
    spread = (expected - 1) * (expected - 2) / (n - 1)
    in_runs = _beyond((runs - expected) / math.sqrt(spread)) if spread > 0 else 0.0

    centred = codes - codes.mean()
    power = float((centred**2).sum())
    serial = _beyond((float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return _above(-2 * sum(math.log(max(p, 1e-300)) for p in (uniform, in_runs, serial)), 6)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed formats, leftmost and not overlapping within a kind."""
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    return sorted(spans)


def _tested(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Long tokens outside the fixed formats, with their class and step of p-value."""
    found, k = [], 0
    for m in TOKEN.finditer(text):
        while k < len(known) and known[k][2] <= m.start():
            k += 1
        name = None if k < len(known) and known[k][0] < m.end() else encoding(m[0])
        if name:
            size = sum(len(m[0]) >= least for least in LENGTHS)
            step = min(300, int(-STEPS * math.log10(max(randomness(m[0], name), 1e-15))))
            found.append({"start": m.start(), "end": m.end(), "class": f"{name}:{size}", "step": step})
    return found


def structured_steps(tested: DataFrame) -> dict[str, int]:
    """For each class (encoding and length) the first step of p-values that counts as structured.

    Benjamini and Hochberg's rule within each class: of the tokens set aside as structured, at most
    FALSE_DISCOVERY are random ones.  Short tokens, whose tests are weak, thus don't share a limit
    with long ones.  The counts by class and step are few whatever the number of texts."""
    counts: dict[str, dict[int, int]] = {}
    for r in tested.groupBy("class", "step").agg(F.count(F.lit(1)).alias("n")).collect():
        counts.setdefault(r["class"], {})[r["step"]] = r["n"]
    limits = {}
    for name, steps in counts.items():
        total, rank, limits[name] = sum(steps.values()), 0, 301
        for step in sorted(steps, reverse=True):
            rank += steps[step]
            if 10 ** (-step / STEPS) <= FALSE_DISCOVERY * rank / total:
                limits[name] = step
    return limits


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def secret_scan(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists all findings as ``kind:start:end`` in characters, by start and then kind:
    assignments to names like password, access key ids, hexadecimal runs, and ``random``, other
    tokens of 20 or more letters and digits that three tests of randomness don't tell from an even
    draw of their alphabet.  ``base_sha256`` is the digest of that list without the random ones.
    Null and empty texts have no findings; repeated rows give repeated rows.  Needs ``doc_id,
    text``; an empty table gives no row."""
    ship_package(docs.sparkSession)

    def scan(batches):
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        tested = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("class", pa.string()), ("step", pa.int32())])
        for batch in batches:
            fixed, tokens = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = fixed_spans(text)
                fixed.append([{"start": a, "kind": kind, "end": b} for a, kind, b in spans])
                tokens.append(_tested(text, spans))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fixed, pa.list_(span)), pa.array(tokens, pa.list_(tested))], ["doc_id", "fixed", "tested"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = settled(docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, fixed array<struct<start: int, kind: int, end: int>>, tested array<struct<start: int, end: int, class: string, step: int>>"), "secrets")
    limits = structured_steps(scanned.select(F.explode("tested").alias("t")).select("t.*"))
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item]) if limits else F.create_map().cast("map<string,int>")
    random = F.transform(F.filter("tested", lambda t: t["step"] < F.coalesce(F.try_element_at(limit, t["class"]), F.lit(0))),
                         lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))

    def number(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(_joined(F.col("fixed")), 256).alias("base_sha256"),
                          _joined(F.array_sort(F.concat("fixed", random))).alias("spans"))
