"""Packing documents into token sequences of fixed length with a grouping genetic algorithm.

Documents are tokenized, those longer than a sequence are cut, and the pieces
are packed into as few sequences as possible. Pieces are dealt out in blocks of
a bounded size. Several islands evolve packings of the same block: crossover
takes well-filled sequences of one parent whole into a copy of the other,
drops the other's sequences that hold the same pieces, and puts the displaced
pieces back where they leave the least room. The first packings take the pieces
in random order, so well-filled sequences are for crossover to bring together.
Between epochs each island's best packing migrates to the next island. An island
stops once it needs no more sequences than the pieces' total length asks for, or
when many children in a row bring no gain.

Sequences that stay loosely filled at the end are gathered from all blocks and
packed again together, until one block holds them all. Where most sequences stay
loose, as with pieces of more than half a sequence, only the emptiest one of each
block goes on. A packing that is packed again starts from what it was, so it
never gets worse.

A null or empty text still has its end token. Repeated rows are packed as
documents of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.text import staged

#: Pieces that one task packs together, about.
BLOCK = 4000
#: A sequence below this share of its length is packed again with those of other blocks.
LOOSE = 0.99


class _TokenBytes(dict):
    """Token ids, as bytes, of runs of text between white space, with A-Z in lower case.

    White space separates tokens, so a text's ids are those of its runs one
    after the other, and runs repeat a lot. Final stops and commas have tokens of
    their own. Plain words go straight to the vocabulary's merges; anything else
    goes through the whole tokenizer. Runs that were used lately stay known.
    """

    LETTERS = "abcdefghijklmnopqrstuvwxyzß" + "".join(chr(c) for c in range(0xE0, 0x100) if c != 0xF7)
    MOST = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.before: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in self.LETTERS}
        self.plain = re.compile(f"[{self.LETTERS}]+")

    def __missing__(self, run: bytes) -> bytes:
        found = self.before.get(run)
        if found is None:
            text = run.decode()
            word = text.rstrip(".,")
            # Marks that follow other marks have tokens in common with them.
            apart = word != text and word[-1:].isalnum()
            found = self[word.encode()] + self[text[len(word):].encode()] if apart else self._tokenized(text)
        if len(self) >= self.MOST:
            self.before = dict(self)
            self.clear()
        self[run] = found
        return found

    def _tokenized(self, run: str) -> bytes:
        lowered = run.lower()
        if self.plain.fullmatch(lowered):
            ids = [t.id for t in self.model.tokenize(lowered.translate(self.written))]
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> _TokenBytes:
    return _TokenBytes(path)


def token_bytes(text: bytes, path: str) -> bytes:
    """The ids of a UTF-8 text, without special tokens, as little-endian 32-bit numbers."""
    known = _token_bytes(path)
    return b"".join(map(known.__getitem__, text.lower().split()))


def cut_pieces(docs: DataFrame, tokenizer: str, length: int, end: int, text: str = "text",
               key: str = "doc_id") -> DataFrame:
    """The documents' pieces: key, piece, start, length and ids_crc32.

    A document is its text's ids and the end token; only those longer than
    ``length`` are cut.
    """
    last = np.array([end], dtype="<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, body in enumerate(batch.column(1)):
                ids = token_bytes(body.as_py(), tokenizer) + last
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[start:start + 4 * length]
                    rows.append((at, piece, start // 4, len(own) // 4, zlib.crc32(own)))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)),
                 *map(pa.array, columns[2:])], ["key", "piece", "start", "length", "ids_crc32"])

    inputs = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return inputs.mapInArrow(cut, f"key {key_type}, piece int, start long, length long, ids_crc32 long")


class _Bins:
    """Sequences being filled; finds the fullest one that still has room."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.tolist(), capacity
        self.items: list[list[int]] = []
        self.room: list[int] = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if a sequence has room for r tokens

    def add(self, items: list[int], room: int | None = None) -> None:
        self.items.append(items)
        self.room.append(self.capacity - sum(self.lengths[i] for i in items) if room is None else room)
        self._offer(len(self.items) - 1)

    def _offer(self, bin_: int) -> None:
        self.by_room.setdefault(self.room[bin_], []).append(bin_)
        self.rooms |= 1 << self.room[bin_]

    def best_fit(self, items: Iterable[int]) -> _Bins:
        """Put each item where it leaves the least room, or in a new sequence."""
        for item in items:
            length = self.lengths[item]
            fitting = self.rooms >> length
            if not fitting:
                self.add([item], self.capacity - length)
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms ^= 1 << room
            self.items[bin_].append(item)
            self.room[bin_] = room - length
            self._offer(bin_)
        return self

    def cost(self) -> tuple[int, int]:
        """Fewer sequences are better, then fuller and emptier ones rather than even ones."""
        return len(self.room), -sum((self.capacity - r)**2 for r in self.room)


def cross(one: _Bins, other: _Bins, draw: np.random.Generator) -> _Bins:
    """A child of two packings: well-filled sequences of the other, and the rest from the first.

    A few of the first one's sequences are also taken apart at random, so that
    parents that are much alike still have new children.
    """
    order = np.argsort(other.room, kind="stable")[:max(1, len(other.room) // 2)]
    taken = order[draw.random(len(order)) < 0.5].tolist()
    lengths = np.array(one.lengths)
    child = _Bins(lengths, one.capacity)
    for b in taken:
        child.add(list(other.items[b]), other.room[b])
    held = {i for b in taken for i in other.items[b]}
    displaced = []
    for items, room, apart in zip(one.items, one.room, (draw.random(len(one.items)) < 0.1).tolist()):
        if apart or not held.isdisjoint(items):
            displaced += [i for i in items if i not in held]
        else:
            child.add(list(items), room)
    blur = draw.uniform(0.8, 1, len(displaced))
    order = np.argsort(-lengths[displaced] * blur) if displaced else []
    return child.best_fit([displaced[i] for i in order])


def evolve(lengths: np.ndarray, parents: list[list[list[int]]], capacity: int, seed: int,
           population: int = 4, patience: int = 12, spare: int = 0) -> _Bins:
    """The best packing found for pieces of these lengths, starting from the parents.

    It ends at ``spare`` more than the least number of sequences that can hold the
    pieces, or after ``patience`` children without a gain.
    """
    draw = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity) + spare
    pool = []
    for parent in parents:
        pool.append(_Bins(lengths, capacity))
        for items in parent:
            pool[-1].add(items)
    while len(pool) < population and (not parents or min(p.cost() for p in pool)[0] > least):
        pool.append(_Bins(lengths, capacity).best_fit(draw.permutation(len(lengths)).tolist()))
    pool.sort(key=_Bins.cost)
    idle = 0
    while pool[0].cost()[0] > least and idle < patience:
        best = pool[0].cost()
        one, other = draw.choice(len(pool), 2)
        child = cross(pool[one], pool[other], draw)
        # Packings of equal cost are mostly the same one; the newest of them stays.
        pool = sorted({p.cost(): p for p in [*pool, child]}.values(), key=_Bins.cost)[:population]
        idle = 0 if pool[0].cost() < best else idle + 1
    return pool[0]


_EVOLVED = "block long, island int, item long, length long, bin long, bins long, fullness long"


def _evolve_island(capacity: int, spare: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        pieces = group.drop_duplicates("item").sort_values("item")
        items, lengths = pieces["item"].to_numpy(), pieces["length"].to_numpy()
        parents = []
        for _, packing in group[group["bin"] >= 0].groupby("origin"):
            at = np.searchsorted(items, packing["item"].to_numpy())
            parents.append([list(x) for x in pd.Series(at).groupby(packing["bin"].to_numpy()).agg(list)])
        block, island = int(group["block"].iloc[0]), int(group["island"].iloc[0])
        best = evolve(lengths, parents, capacity, seed=block * 31 + island, spare=spare)
        bins, fullness = best.cost()  # equal counts are told apart by the second
        own = np.zeros(len(items), dtype=np.int64)
        for number, held in enumerate(best.items):
            own[held] = number
        return pd.DataFrame({"block": block, "island": island, "item": items, "length": lengths, "bin": own,
                             "bins": bins, "fullness": fullness})
    return run


def _pack_blocks(pieces: DataFrame, capacity: int, islands: int, epochs: int, spare: int) -> DataFrame:
    """(item, length, block, bin): the best island's packing of each block.

    One sequence to spare is enough where loose ones are packed again later.
    ``pieces`` has item, length, block, and the bin the piece is in so far (-1: none).
    """
    state = pieces.select("block", "item", "length", "bin", F.lit(0).alias("origin"),
                          F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
    for epoch in range(epochs):
        evolved = staged(state.groupBy("block", "island").applyInPandas(_evolve_island(capacity, spare), _EVOLVED), "islands")
        # Each island goes on with its own best packing and that of the island before it.
        state = evolved.select("block", "item", "length", "bin", F.col("island").alias("origin"), F.explode(
            F.array("island", F.pmod(F.col("island") + 1, F.lit(islands)))).alias("island"))
    best = evolved.groupBy("block").agg(F.min(F.struct("bins", "fullness", "island"))["island"].alias("island"))
    return evolved.join(best, ["block", "island"]).select("item", "length", "block", "bin")


def pack_pieces(pieces: DataFrame, capacity: int, islands: int = 2, epochs: int = 2) -> DataFrame:
    """(item, sequence_id) for pieces (item, length); equal ids share a sequence."""
    whole = pieces.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"))
    left = pieces.where(F.col("length") < capacity).withColumn("bin", F.lit(-1).cast("long"))
    count = left.count()
    settled, turn, group = whole, 0, F.col("item")
    while count:
        blocks = -(-count // BLOCK)
        packed = staged(_pack_blocks(left.withColumn("block", F.pmod(F.xxhash64(group, F.lit(turn)), F.lit(blocks))),
                                     capacity, islands, epochs, spare=int(blocks > 1)), "packed")
        # A number of its own for each sequence: turn, block and bin.
        packed = packed.withColumn("sequence_id", F.lit(turn << 56) + F.col("block") * (1 << 16) + F.col("bin"))
        if blocks == 1:
            return settled.union(packed.select("item", "sequence_id"))
        fills = packed.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
        packed = staged(packed.join(fills, "sequence_id"), "packed")
        loose = F.col("fill") < LOOSE * capacity
        again = packed.where(loose).count()
        if again > 0.7 * count:
            emptiest = packed.groupBy("block").agg(F.min(F.struct("fill", "sequence_id"))["sequence_id"].alias("emptiest"))
            packed = staged(packed.join(emptiest, "block"), "packed")
            loose = F.col("sequence_id") == F.col("emptiest")
            again = packed.where(loose).count()
        settled = settled.union(packed.where(~loose).select("item", "sequence_id"))
        left = packed.where(loose).select("item", "length", F.col("sequence_id").alias("bin"))
        count, turn, group = again, turn + 1, F.col("bin")
    return settled


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end: int = 1,
                   text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every piece with its place: key, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a tokenizer file; by default the word-level one
    in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = staged(cut_pieces(docs, path, length, end, text, key)
                    .withColumn("item", F.monotonically_increasing_id()), "pieces")
    placed = pieces.join(pack_pieces(pieces.select("item", "length"), length), "item")
    before = Window.partitionBy("sequence_id").orderBy("item")
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id",
                         (F.sum("length").over(before) - F.col("length")).alias("offset"))
