"""Documents packed into training sequences of fixed length, with as few sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import settled
from scorewright.llm.words import Cached
from scorewright.session import ship_package

SEQUENCE = 2048
VOCABULARY = "word_bpe_49k.json"
SEPARATOR = 0  # id after each document

BLOCK = 4000  # pieces packed together
ISLANDS, EPOCHS = 2, 2
POPULATION, GENERATIONS = 4, 4


BLANKS = re.compile("[ \n]+")


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Cached:
    """Token ids, as bytes, of words without blanks.  A process encodes each of them once, as long
    as the table has room, and a word with a comma or full stop behind it as its two parts.

    A word of composed lower-case letters passes the vocabulary's normalising and splitting
    unchanged, so its bytes go straight to the merge rules."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(tokenizer_file)
    merges, byte_level = tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
    as_bytes = Cached(lambda letter: byte_level.pre_tokenize_str(chr(letter))[0][0])

    def ids(word: str) -> bytes:
        # Some capital letters become a letter and a mark, which a full stop would join.
        if word[-1:] in (",", ".") and word[-2:-1].isalnum() and (word[-2].isascii() or word[-2].isalpha() and word[-2].islower()):
            return known[word[:-1]] + known[word[-1]]
        if word.isalpha() and word.islower() and is_normalized("NFC", word):
            found = [token.id for token in merges.tokenize(word if word.isascii() else word.translate(as_bytes))]
        else:
            found = tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", found).tobytes()

    known = Cached(ids)
    return known


def token_ids(text: str, known: Cached) -> bytes:
    """The ids of a whole text.  The vocabulary has no upper case, so A to Z may fold before the
    words are looked up, unless the text could name a special token."""
    if "<|" not in text:
        text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    return b"".join(map(known.__getitem__, BLANKS.split(text)))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: documents as token ids, cut every ``sequence``."""
    def cut(batches):
        known, last = encoder(tokenizer_file), np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            rows, starts, lengths, sums = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = token_ids(text.as_py() or "", known) + last
                for at in range(0, len(ids), sequence * 4):
                    piece = ids[at: at + sequence * 4]
                    rows.append(row)
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            start = pa.array(starts, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(np.array(starts, np.int32) // sequence), start,
                 pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Packer:
    """Packings of one block of pieces; a packing gives each piece the number of its bin."""

    def __init__(self, lengths: np.ndarray, sequence: int, seed: int):
        self.lengths, self.sequence = lengths, sequence
        self.least = -(-int(lengths.sum()) // sequence)
        self.random = np.random.default_rng(seed)

    def fills(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins, self.lengths, minlength=len(bins) and bins.max() + 1).astype(np.int64)

    def fitness(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer bins first; of equal ones, the packing that leaves its free room in one place."""
        fills = self.fills(bins)
        return -len(fills), float((fills**2).sum())

    def best_fit(self, bins: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Put ``pieces`` each into the fullest bin with room for it, else into a new one."""
        bins = bins.copy()
        bins[pieces] = -1
        used = bins >= 0
        bins[used] = np.unique(bins[used], return_inverse=True)[1]
        rooms, open_rooms, n_bins = {}, 0, int(bins.max(initial=-1)) + 1
        for bin_, fill in enumerate(np.bincount(bins[used], self.lengths[used], minlength=n_bins)):
            room = self.sequence - int(fill)
            rooms.setdefault(room, []).append(bin_)
            open_rooms |= 1 << room
        for piece in pieces:
            length = int(self.lengths[piece])
            fitting = open_rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                bin_ = rooms[room].pop()
                if not rooms[room]:
                    open_rooms ^= 1 << room
            else:
                room, bin_, n_bins = self.sequence, n_bins, n_bins + 1
            bins[piece] = bin_
            rooms.setdefault(room - length, []).append(bin_)
            open_rooms |= 1 << (room - length)
        return bins

    def by_length(self, pieces: np.ndarray, jitter: float = 0.0) -> np.ndarray:
        """Longest first; with some jitter another order each time."""
        return pieces[np.argsort(-self.lengths[pieces] * (1 + jitter * self.random.random(len(pieces))), kind="stable")]

    def crossover(self, mother: np.ndarray, father: np.ndarray) -> np.ndarray:
        """Some of the father's fullest bins enter the mother whole; her bins that hold one of their
        pieces are emptied, and the pieces this displaces go where they fit best."""
        fills = self.fills(father)
        chosen = (fills >= np.median(fills)) & (self.random.random(len(fills)) < 0.5)
        brought = chosen[father]
        broken = np.zeros(mother.max() + 1, bool)
        broken[mother[brought]] = True
        child = np.where(brought, father + len(broken), mother)
        return self.best_fit(child, self.by_length(np.flatnonzero(broken[mother] & ~brought)))

    def evolve(self, elites: list[np.ndarray]) -> np.ndarray:
        """The best packing after some generations that start from ``elites``."""
        everything = np.arange(len(self.lengths))
        population = list(elites)
        while len(population) < POPULATION:
            jitter = 0.1 * len(population)
            population.append(self.best_fit(np.full(len(everything), -1), self.by_length(everything, jitter)))
            if self.fitness(population[-1])[0] == -self.least:
                return population[-1]
        for _ in range(GENERATIONS):
            for _ in range(POPULATION // 2):
                a, b = self.random.permutation(len(population))[:2]
                population.append(self.crossover(population[a], population[b]))
            population = sorted(population, key=self.fitness, reverse=True)[:POPULATION]
            if self.fitness(population[0])[0] == -self.least:
                break
        return population[0]


def _epoch(islands: DataFrame, sequence: int, epoch: int) -> DataFrame:
    """``block, island, bins``: each island's best packing, from ``lengths`` and its ``elites``."""
    def run(batches):
        for batch in batches:
            found = []
            for block, island, lengths, elites in zip(*(batch.column(c).to_pylist() for c in ("block", "island", "lengths", "elites"))):
                packer = Packer(np.array(lengths, np.int64), sequence, hash((block, island, epoch)) & 0xFFFFFFFF)
                found.append(packer.evolve([np.array(e) for e in elites]).tolist())
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("island"), pa.array(found, pa.list_(pa.int32()))], ["block", "island", "bins"])

    return islands.mapInArrow(run, "block bigint, island int, bins array<int>")


def pack(docs: DataFrame, tokenizer_file: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and a separator; one longer than ``sequence`` is cut into pieces
    of that length and a rest.  Null and empty texts are a separator alone, repeated rows are
    documents of their own, and an empty table gives no row.  Needs ``doc_id, text``.

    Pieces are dealt at random to blocks.  A grouping genetic algorithm packs each block on
    several islands, and between epochs the best packings move on to the next island.  Blocks
    share no sequence, which costs less than one sequence in a block of thousands."""
    ship_package(docs.sparkSession)
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = settled(tokenized_pieces(docs, tokenizer_file, sequence), "pieces")
    n_blocks = max(1, -(-pieces.count() // BLOCK))
    columns = ["length", "doc_id", "piece", "start", "ids_crc32"]
    # Dealt by their place in the table, repeated rows spread like all others.
    block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)).alias("block")
    blocks = settled(pieces.select(block, F.struct(*columns).alias("piece")).groupBy("block")
                     .agg(F.array_sort(F.collect_list("piece")).alias("pieces")), "blocks")
    islands = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("pieces.length").alias("lengths"))
    elites = None
    for epoch in range(EPOCHS):
        if elites is None:
            start = islands.withColumn("elites", F.array().cast("array<array<int>>"))
        else:
            moved = elites.union(elites.select("block", ((F.col("island") + 1) % ISLANDS).cast("int"), "bins"))
            start = islands.join(moved.groupBy("block", "island").agg(F.collect_list("bins").alias("elites")), ["block", "island"])
        elites = settled(_epoch(start.repartition("block", "island"), sequence, epoch), "elites")
    best = elites.groupBy("block").agg(F.min_by("bins", F.struct(F.array_max("bins"), "island")).alias("bins"))
    placed = (blocks.join(best, "block").select("block", F.explode(F.arrays_zip("pieces", "bins")).alias("p"))
              .select("block", "p.pieces.*", F.col("p.bins").alias("bin")))
    before = F.sum("length").over(_in_bin()) - F.col("length")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("block") * BLOCK * 4 + F.col("bin")).alias("sequence_id"), before.alias("offset"))


def _in_bin():
    from pyspark.sql import Window

    return Window.partitionBy("block", "bin").orderBy("length", "doc_id", "piece", "start", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
