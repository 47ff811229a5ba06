"""Interpolated modified Kneser-Ney language model of three words in a row.

Learning counts words and triples of neighbouring words over the whole corpus in
Spark; how many different words stand before each pair follows from the triples.
The model is a folder of flat files: word hashes in order, with counts beside
them; pair keys in order, with theirs; and the contexts, which are the first two
words of triples, each with the words that follow it. Most counts are small and
take one byte; the others are listed apart, with 64 bits each. Scoring tasks map
the files into memory, so all workers of a machine share one copy of a file that
it holds, and read only the parts they look up.

Between tasks, sorted numbers travel as differences whose first bytes, second
bytes and so on stand together, which compresses well.

Tokens are a text's words with A-Z in lower case, then one end mark; the end
mark also stands before the first word, which has no other context. The
probability of a word after two others is its discounted count plus the freed
share times its probability after the nearer one. That rests on how many
different words stand before the pair, or on plain counts at the start of a
text, and gives its own freed share to the word alone, which rests on how many
different words it follows. What is left there goes to all words alike, one of
which stands for every unknown word, so the probabilities after any words sum
to 1. Null and empty texts have the end mark only.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.files import map_array, write_array
from sightline.llm.text import brief_shuffles, free_name, staged
from sightline.session import new_run_folder

#: Stands for the end of a text among the word hashes.
END = 0
#: Spreads pair keys evenly over 64 bits; being odd, it can be undone.
SPREAD = 0x9E3779B97F4A7C15
UNDO = pow(SPREAD, -1, 2**64)
#: Words in one file of the model, about; files of pairs and triples hold up to twice as many.
PART = 2_000_000
#: Tokens that a task looks at together.
CHUNK = 1_000_000
#: Bytes of text that hold about as many tokens.
CHUNK_BYTES = 6 * CHUNK
#: Puts A-Z in lower case and turns white space into spaces. UTF-8 has these bytes in no other character.
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b" " * 5)
#: By how many bytes of a word are left: what to keep of the next eight.
KEEP = np.array([2 ** (8 * n) - 1 for n in range(9)], dtype=np.uint64)
#: Words with more bytes are hashed one by one.
LONG_WORD = 64


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits, in place; different numbers stay different."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x ^= x >> np.uint64(33)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def _hash_words(text: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes at a time. The text goes on for eight bytes after the last word."""
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    hashes = _mix(sizes.astype(np.uint64) * np.uint64(SPREAD) ^ eights[starts] & KEEP[np.minimum(sizes, 8)])
    left, done = np.flatnonzero((sizes > 8) & (sizes <= LONG_WORD)), 8
    while len(left):
        hashes[left] = _mix(hashes[left] ^ eights[starts[left] + done] & KEEP[np.minimum(sizes[left] - done, 8)])
        done += 8
        left = left[sizes[left] > done]
    for i in np.flatnonzero(sizes > LONG_WORD):
        word = text[starts[i]:starts[i] + sizes[i]]
        hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def _hash_texts(text: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of texts that stand one after the other, and where each text's tokens start."""
    text = text.translate(PLAIN) + b" " * 8
    # A word starts or ends where letters meet a space or the next text.
    letters = np.frombuffer(text, np.uint8) != ord(" ")
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    first[bounds] = letters[bounds]
    last = letters[:-1] & ~letters[1:]
    inner = bounds[bounds > 0] - 1
    last[inner] = letters[inner]
    starts = np.flatnonzero(first)
    words, texts = np.searchsorted(starts, bounds), np.arange(len(bounds) - 1)
    hashes = np.full(len(starts) + len(texts), END, dtype=np.uint64)
    hashes[np.arange(len(starts)) + np.repeat(texts, np.diff(words))] = _hash_words(
        text, starts, np.flatnonzero(last) + 1 - starts)
    return hashes, words[:-1] + texts


def _token_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Token hashes of whole texts, some megabytes at a time, and where each text's tokens start."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, side="right")) - 1)
        yield _hash_texts(texts.buffers()[2][bounds[row]:bounds[stop]].to_pybytes(), bounds[row:stop + 1] - bounds[row])
        row = stop


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).alias("text")


def tokens(text: Column) -> Column:
    """The hashes of a text's tokens: its words, then the end mark."""
    @F.arrow_udf("array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = []
        for hashes, starts in _token_hashes(texts):
            found.append(pa.ListArray.from_arrays(
                pa.array(np.append(starts, len(hashes)), pa.int32()), pa.array(hashes.view(np.int64))))
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int64()))

    return hashed(F.coalesce(text, F.lit("")))


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The file that holds each 64-bit key: equal ranges of the key's high bits."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _order(keys: np.ndarray) -> np.ndarray:
    """The places of unsigned 64-bit keys in ascending order, several times quicker than ``np.argsort``.

    Plain numbers sort fastest, so each place takes the low bits of its key;
    what that leaves out of order is little and is sorted afterwards.
    """
    if not len(keys):
        return np.zeros(0, dtype=np.int64)
    low, unused = np.uint64(len(keys).bit_length()), np.uint64(64 - int(keys.max()).bit_length())
    mixed = (keys << unused >> low << low) | np.arange(len(keys), dtype=np.uint64)
    mixed.sort()
    order = (mixed & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    ordered = keys[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
    return order


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct unsigned 64-bit keys in order, and the place of each key among them."""
    order = _order(keys)
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


@dataclass(frozen=True)
class Discounts:
    """What is taken off counts of 1, of 2, and of 3 and more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many counts are 1, 2, 3 and 4; halves where they are too few to tell."""
        if not n1 or not n2:
            return cls(0.5, 0.5, 0.5)
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5)
        return cls(*(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)))

    def of_counts(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, self.one, self.two, self.more])[np.minimum(counts, 3)]


def _by_part(keys: np.ndarray, parts: int) -> Iterator[tuple[int, slice]]:
    """Each file's number and the slice of the sorted keys that belongs to it."""
    ends = np.searchsorted(_part_of(keys, parts), np.arange(parts + 1))
    for part, (low, high) in enumerate(zip(ends, ends[1:])):
        if high > low:
            yield part, slice(low, high)


def _search(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key among the known ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def _search_ranges(known: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in its own range of the known ones, and whether it is there.

    Each range, from ``low`` to before ``high``, is sorted in itself and not empty.
    """
    at = low.copy()
    # Most ranges hold one value and need no search; the others halve until one is left.
    left = np.flatnonzero(high - low > 1)
    low, high, own = low[left], high[left], wanted[left]
    while len(left):
        middle = (low + high) // 2
        beyond = known[middle] > own
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
        more = high - low > 1
        at[left[~more]] = low[~more]
        left, low, high, own = left[more], low[more], high[more], own[more]
    return at, known[at] == wanted


@dataclass(frozen=True)
class WordIndex:
    """Files of sorted word hashes; a word's number is its place in all of them."""

    paths: tuple[str, ...]
    firsts: tuple[int, ...]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown words. The hashes must be sorted."""
        found = np.full(len(hashes), -1, dtype=np.int64)
        for part, own in _by_part(hashes, len(self.paths)):
            at, there = _search(map_array(self.paths[part], np.uint64), hashes[own])
            found[own] = np.where(there, at + self.firsts[part], -1)
        return found


#: The largest count that is kept in one byte; 255 stands for a count in the list of large ones.
SMALL = 254


@dataclass(frozen=True)
class CountFiles:
    """A file with a byte for each count, and one with the places and values of large counts."""

    small: str
    large: str

    @classmethod
    def write(cls, folder: str, name: str, counts: np.ndarray) -> CountFiles:
        large = np.flatnonzero(counts > SMALL).astype(np.uint64)
        return cls(write_array(folder, name, np.minimum(counts, SMALL + 1).astype(np.uint8)),
                   write_array(folder, f"{name}-large", np.concatenate([large, counts[large.astype(np.int64)].astype(np.uint64)])))

    def at(self, places: np.ndarray) -> np.ndarray:
        """The counts at these places."""
        found = map_array(self.small, np.uint8)[places].astype(np.int64)
        beyond = np.flatnonzero(found > SMALL)
        if len(beyond):
            large = map_array(self.large, np.uint64).reshape(2, -1)
            found[beyond] = large[1][np.searchsorted(large[0], places[beyond].astype(np.uint64))]
        return found


@dataclass(frozen=True)
class ContextFiles:
    """One part's contexts, in order, where the triples that each begins start, and those triples."""

    keys: str
    starts: str
    words: str
    counts: CountFiles


@dataclass(frozen=True)
class Model:
    """A learned model: its totals and the paths of its files."""

    tokens: int
    words: int
    pairs: int
    free: float
    word_discounts: Discounts
    pair_discounts: Discounts
    triple_discounts: Discounts
    index: WordIndex
    facts: tuple[str, ...]
    pair_keys: tuple[str, ...]
    pair_counts: tuple[CountFiles, ...]
    contexts: tuple[ContextFiles | None, ...]

    def _facts(self, numbers: np.ndarray) -> np.ndarray:
        """FACTS of each word number, zeros for -1. The numbers other than -1 must be sorted."""
        found = np.zeros((len(numbers), len(FACTS)), dtype=np.int64)
        part = np.searchsorted(np.array(self.index.firsts), numbers, side="right") - 1
        for k in np.unique(part[numbers >= 0]):
            own = np.flatnonzero((part == k) & (numbers >= 0))
            found[own] = map_array(self.facts[k], np.int64).reshape(-1, len(FACTS))[numbers[own] - self.index.firsts[k]]
        return found

    def _pair_counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each pair key, which must be sorted."""
        counts = np.zeros(len(keys), dtype=np.int64)
        for part, own in _by_part(keys, len(self.pair_keys)):
            at, there = _search(map_array(self.pair_keys[part], np.uint64), keys[own])
            counts[np.arange(own.start, own.stop)[there]] = self.pair_counts[part].at(at[there])
        return counts

    def _triples(self, keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted share of each word after its context, and the share that the context frees.

        The context keys must be sorted. Unknown contexts free everything.
        """
        direct, freed, d = np.zeros(len(keys)), np.ones(len(keys)), self.triple_discounts
        for part, own in _by_part(keys, len(self.contexts)):
            files = self.contexts[part]
            if files is None:
                continue
            at, there = _search(map_array(files.keys, np.uint64), keys[own])
            if not there.any():
                continue
            own, (at, same) = np.arange(own.start, own.stop)[there], np.unique(at[there], return_inverse=True)
            starts = map_array(files.starts, np.uint32)
            start, end = starts[at].astype(np.int64), starts[at + 1].astype(np.int64)
            # All counts of these contexts, one context after the other.
            begins = np.concatenate([[0], np.cumsum(end - start)])
            counts = files.counts.at(np.repeat(start - begins[:-1], end - start) + np.arange(begins[-1]))
            total = np.add.reduceat(counts, begins[:-1])
            freed[own] = (np.add.reduceat(d.of_counts(counts), begins[:-1]) / total)[same]
            place, found = _search_ranges(map_array(files.words, np.uint32), start[same], end[same], words[own])
            count = np.where(found, files.counts.at(place), 0)
            direct[own] = (count - d.of_counts(count)) / total[same]
        return direct, freed

    def score(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is known, log10 of its add-one estimate, log10 of its probability.

        ``hashes`` holds whole texts one after the other, each with its end mark.
        """
        distinct, place = _distinct(hashes.view(np.uint64))
        numbers = self.index.numbers(distinct)
        count, begun, once, twice, often, follows = self._facts(numbers).T
        base = np.log10((count + 1) / (self.tokens + self.words + 1))
        lower = ((follows - self.word_discounts.of_counts(follows)) / max(self.pairs, 1)
                 + self.free / (self.words + 1))
        d = self.pair_discounts
        freed = np.where(begun > 0, (d.one * once + d.two * twice + d.more * often) / np.maximum(begun, 1), 1.0)
        end = np.searchsorted(distinct, np.uint64(END))
        first, second = _two_before(place, end)
        known = np.flatnonzero((numbers[second] >= 0) & (numbers[place] >= 0))
        keys = pair_keys(numbers[second[known]], numbers[place[known]])
        order = _order(keys)
        pair = np.zeros(len(place), dtype=np.int64)
        pair[known[order]] = self._pair_counts(keys[order])
        chance = (pair - d.of_counts(pair)) / np.maximum(begun[second], 1) + freed[second] * lower[place]
        known = np.flatnonzero((second != end) & (numbers[first] >= 0) & (numbers[second] >= 0))
        keys = pair_keys(numbers[first[known]], numbers[second[known]])
        order = _order(keys)
        known = known[order]
        direct, left = self._triples(keys[order], numbers[place[known]])
        chance[known] = direct + left * chance[known]
        return count[place] > 0, base[place], np.log10(chance)


#: Per word: its count; the different words before the pairs it begins, in all; the pairs it begins
#: that have one such word, two, more; the words it follows.
FACTS = ("count", "begun", "once", "twice", "often", "follows")


def _two_before(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The last but one and the last token before each, of whole texts; end marks before a text."""
    second = np.concatenate([[end], tokens[:-1]])
    return np.where(second == end, end, np.concatenate([[end], second[:-1]])), second


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of word numbers, different for different pairs."""
    return (first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)) * np.uint64(SPREAD)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed with bytes of the same weight side by side."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: pa.Buffer) -> np.ndarray:
    count = int.from_bytes(packed[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * count, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The order of pair keys by word numbers, in which they are close together, and the keys in that order."""
    pairs = keys * np.uint64(UNDO)
    order = _order(pairs)
    return order, _packed(np.diff(pairs[order], prepend=np.uint64(0)))


def _unpacked_keys(packed: pa.Buffer) -> np.ndarray:
    return np.cumsum(_unpacked(packed), dtype=np.uint64) * np.uint64(SPREAD)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct token hashes of this task's texts with their counts, a few million tokens at a time."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(held)
        held.clear()
        hashes, counts = _sums(hashes)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.view(np.int64))],
                                          ["hash", "count"])

    held, size = [], 0
    for batch in batches:
        for hashes, _ in _token_hashes(batch.column(0)):
            held.append(hashes)
            size += len(hashes)
            if size >= 4 * CHUNK:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def _add_up(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct triples in order: contexts, how many triples each begins, their words and counts."""
    distinct, place = _distinct(contexts)
    keys, counts = _sums(place.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64), counts)
    sizes = np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(distinct))
    return distinct, sizes, keys.astype(np.uint32), counts


def _count_triples(index: WordIndex, parts: int):
    """Triples with their counts in this task's texts, as one row of bytes for each part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes, _ in _token_hashes(batch.column(0)):
                distinct, place = _distinct(hashes)
                numbers = index.numbers(distinct)[place]
                # Every text ends with the end mark. Word numbers fit 32 bits.
                held.append((pair_keys(*_two_before(numbers, numbers[-1])), numbers.astype(np.uint32)))
                size += len(numbers)
                if size >= 4 * CHUNK:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        contexts, words = (np.concatenate(x) for x in zip(*held))
        held.clear()
        contexts, sizes, words, counts = _add_up(contexts, words)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        rows = []
        for part, own in _by_part(contexts, parts):
            order, keys = _packed_keys(contexts[own])
            order += own.start
            triples = np.repeat(starts[order] - np.cumsum(sizes[order]) + sizes[order], sizes[order])
            triples += np.arange(len(triples))
            rows.append((part, keys, *map(_packed, (sizes[order], words[triples], counts[triples]))))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
            ["part", "contexts", "sizes", "words", "counts"])

    return count


def _merge_triples(folder: str, end: int):
    """Adds up one part's triples over all tasks and writes its files. ``end`` is the end mark's number."""
    def merge(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        contexts = np.concatenate([_unpacked_keys(b.as_buffer()) for b in group.column("contexts")])
        sizes, words, counts = (np.concatenate([_unpacked(b.as_buffer()) for b in group.column(c)])
                                for c in ("sizes", "words", "counts"))
        contexts, sizes, words, counts = _add_up(np.repeat(contexts, sizes.astype(np.int64)), words, counts)
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint32)
        # First words of texts are scored as pairs, so their triples say nothing of the discounts.
        inner = np.repeat(contexts != pair_keys(np.array([end]), np.array([end])), sizes)
        few = np.bincount(np.minimum(counts[inner], 5).astype(np.int64), minlength=6)
        written = CountFiles.write(folder, f"context-counts-{part}", counts)
        return pa.table({
            "part": pa.array([part], pa.int32()),
            **{name: [write_array(folder, f"context-{name}-{part}", values)] for name, values in (
                ("keys", contexts), ("starts", starts), ("words", words))},
            "small": [written.small], "large": [written.large],
            "few": pa.array([few[1:5].tolist()], pa.list_(pa.int64()))})

    return merge


def _count_words_before(end: int, parts: int):
    """From context files: for each pair that ends a triple, how many different words stand before it.

    At the start of a text only the end mark can, so such pairs have their plain counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                contexts = map_array(row["keys"], np.uint64) * np.uint64(UNDO)
                second = np.repeat(contexts & np.uint64(2**32 - 1), np.diff(map_array(row["starts"], np.uint32)))
                keys, values = pair_keys(second, map_array(row["words"], np.uint32)), np.ones(len(second), np.uint64)
                begins = np.flatnonzero(second == end)
                values[begins] = CountFiles(row["small"], row["large"]).at(begins)
                keys, values = _sums(keys, values)
                rows = []
                for part, own in _by_part(keys, parts):
                    order, packed = _packed_keys(keys[own])
                    rows.append((part, packed, _packed(values[own][order])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                    ["part", "keys", "counts"])

    return count


def _sums(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts, or with how often it occurs."""
    order = None if counts is None else _order(keys)
    keys = np.sort(keys) if order is None else keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    if order is None:
        return keys[starts], np.diff(starts, append=len(keys)).astype(np.uint64)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.uint64)


def _merge_pairs(folder: str):
    """Adds up one part's pairs over all files of triples and writes its two files."""
    def merge(group: pa.Table) -> pa.Table:
        part = group.column("part")[0].as_py()
        keys = np.concatenate([_unpacked_keys(b.as_buffer()) for b in group.column("keys")])
        keys, counts = _sums(keys, np.concatenate([_unpacked(b.as_buffer()) for b in group.column("counts")]))
        few = np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)
        written = CountFiles.write(folder, f"pair-counts-{part}", counts)
        return pa.table({
            "part": pa.array([part], pa.int32()), "keys": [write_array(folder, f"pair-keys-{part}", keys)],
            "small": [written.small], "large": [written.large],
            "few": pa.array([[len(keys), *few[1:5].tolist()]], pa.list_(pa.int64()))})

    return merge


def _pair_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pair files: FACTS of each word but its count."""
    for batch in batches:
        for row in batch.to_pylist():
            pairs = map_array(row["keys"], np.uint64) * np.uint64(UNDO)
            counts = CountFiles(row["small"], row["large"]).at(np.arange(len(pairs)))
            first, second = pairs >> np.uint64(32), pairs & np.uint64(2**32 - 1)
            ids, place = np.unique(np.concatenate([first, second]), return_inverse=True)
            begins, follows = place[:len(first)], place[len(first):]
            columns = [np.bincount(begins, counts, len(ids))]
            columns += [np.bincount(begins[own], minlength=len(ids)) for own in (counts == 1, counts == 2, counts > 2)]
            columns.append(np.bincount(follows, minlength=len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (ids, *columns)],
                                             ["id", *FACTS[1:]])


def _write_columns(folder: str, kind: str, columns: tuple[str, ...]):
    """Writes one part's columns, ordered by id, side by side in one file."""
    def write(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        part = group.column("part")[0].as_py()
        values = np.stack([group.column(c).to_numpy() for c in columns], axis=1)
        return pa.table({"part": pa.array([part], pa.int32()), "path": [write_array(folder, f"{kind}-{part}", values)]})

    return write


def _number_words(documents: DataFrame) -> tuple[DataFrame, list[int]]:
    """All distinct tokens (part, id, hash, count), and the first id of each part.

    Ids follow the unsigned order of the hashes.
    """
    words = staged(documents.mapInArrow(_count_words, "hash long, count long")
                   .groupBy("hash").agg(F.sum("count").alias("count")), "words")
    parts = max(1, -(-words.count() // PART))
    high = F.shiftrightunsigned("hash", 32)
    words = words.withColumn("part", F.shiftright(high * parts, 32).cast("int"))
    sizes = dict(words.groupBy("part").count().collect())
    firsts = [sum(sizes.get(k, 0) for k in range(part)) for part in range(parts)]
    if firsts[-1] + sizes.get(parts - 1, 0) > 2**32:
        raise ValueError("words are numbered for at most 2**32 different words")
    order = Window.partitionBy("part").orderBy(F.col("hash").bitwiseXOR(F.lit(-(2**63))))
    first = F.element_at(F.array(*[F.lit(f).cast("long") for f in firsts]), F.col("part") + 1)
    return staged(words.withColumn("id", first + F.row_number().over(order) - 1), "numbered-words"), firsts


def learn(texts: DataFrame, text: str = "text") -> Model:
    """The model learned from every row's text; its files lie in the session's shared folder."""
    with brief_shuffles(texts.sparkSession):
        return _learn(texts, text)


def _learn(texts: DataFrame, text: str) -> Model:
    spark = texts.sparkSession
    folder = new_run_folder(spark, "kneser-ney")
    documents = texts.select(_text(text))
    words, firsts = _number_words(documents)
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()

    def word_files(table: DataFrame, kind: str, columns: tuple[str, ...]) -> tuple[str, ...]:
        rows = dict(table.groupBy("part").applyInArrow(
            _write_columns(folder, kind, columns), "part int, path string").collect())
        return tuple(rows.get(k) or write_array(folder, kind, np.zeros(0)) for k in range(len(firsts)))

    index = WordIndex(word_files(words, "hashes", ("hash",)), tuple(firsts))
    parts = max(1, -(-total // (2 * PART)))
    end = int(index.numbers(np.array([END], np.uint64))[0])  # -1 without texts
    counted = documents.mapInArrow(
        _count_triples(index, parts), "part int, contexts binary, sizes binary, words binary, counts binary")
    triples = counted.groupBy("part").applyInArrow(
        _merge_triples(folder, end),
        "part int, keys string, starts string, words string, small string, large string, few array<long>").collect()
    contexts = {r.part: ContextFiles(r["keys"], r.starts, r.words, CountFiles(r.small, r.large)) for r in triples}
    named = spark.createDataFrame([(c.keys, c.starts, c.words, c.counts.small, c.counts.large) for c in contexts.values()],
                                  "keys string, starts string, words string, small string, large string")
    counted = named.repartition(max(1, len(contexts))).mapInArrow(
        _count_words_before(end, parts), "part int, keys binary, counts binary")
    files = counted.groupBy("part").applyInArrow(
        _merge_pairs(folder), "part int, keys string, small string, large string, few array<long>").collect()
    paths = {r.part: (r["keys"], CountFiles(r.small, r.large)) for r in files}
    empty = write_array(folder, "no-pairs", np.zeros(0))
    pairs, *few = (sum(r.few[k] for r in files) for k in range(5))

    named = spark.createDataFrame([(r["keys"], r.small, r.large) for r in files], "keys string, small string, large string")
    begun = (named.repartition(max(1, len(files))).mapInArrow(
        _pair_facts, "id long, begun long, once long, twice long, often long, follows long")
        .groupBy("id").agg(*[F.sum(c).alias(c) for c in FACTS[1:]]))
    facts = staged(words.join(begun, "id", "left").na.fill(0, list(FACTS[1:])), "word-facts")
    follows = dict(facts.groupBy(F.least("follows", F.lit(5)).alias("follows")).count().collect())
    more = sum(follows.get(k, 0) for k in (3, 4, 5))
    d = Discounts.of(*(follows.get(k, 0) for k in (1, 2, 3, 4)))
    freed = d.one * follows.get(1, 0) + d.two * follows.get(2, 0) + d.more * more
    return Model(
        tokens=total, words=distinct, pairs=pairs, free=freed / pairs if pairs else 1.0,
        word_discounts=d, pair_discounts=Discounts.of(*few),
        triple_discounts=Discounts.of(*(sum(r.few[k] for r in triples) for k in range(4))), index=index,
        facts=word_files(facts, "facts", FACTS),
        pair_keys=tuple(paths.get(k, (empty, None))[0] for k in range(parts)),
        pair_counts=tuple(paths.get(k, (None, CountFiles(empty, empty)))[1] for k in range(parts)),
        contexts=tuple(contexts.get(k) for k in range(parts)))


def score_texts(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The table with n_tokens, n_known, base_score, score and perplexity of each text.

    base_score and score are log10 probabilities of the whole text, by single
    words with add-one smoothing and by the model. perplexity is the model's,
    per token. Input columns with those names are replaced.
    """
    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros((4, 0))]
        for hashes, starts in _token_hashes(texts):
            found.append(np.stack([np.add.reduceat(x.astype(np.float64), starts)
                                   for x in (np.ones(len(hashes)), *model.score(hashes))]))
        n_tokens, n_known, base_score, score = np.concatenate(found, axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(x) for x in (n_tokens.astype(np.int64), n_known.astype(np.int64), base_score, score)],
            ["n_tokens", "n_known", "base_score", "score"])

    scores = free_name(df, "scores")
    rows = df.withColumn(scores, score(_text(text)))
    rows = rows.withColumns({c: F.col(scores)[c] for c in ("n_tokens", "n_known", "base_score", "score")})
    return rows.drop(scores).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
