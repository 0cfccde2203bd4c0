"""Finding benchmark items that leaked into documents.

Every document is covered by windows whose length follows the benchmark
items' own, and each window has a SimHash over its word pairs. Items are
fingerprinted at every offset, documents only at every fourth word: a passage
that reaches the similarity threshold always contains an unedited window that
starts at such a word. A multi-index over four blocks of 16 bits returns every
item fingerprint within 3 bits, and the exact weighted share of the item's
five-word shingles found at that place decides. Items too short for a window
are found whole, by the hash of all their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W

STRIDE = 4
RADIUS = 3
BLOCKS = 4  # pigeonhole: within RADIUS bits, one of RADIUS + 1 blocks is equal
BLOCK_BITS = 64 // BLOCKS
SHINGLE = 5
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def split_words(texts: pa.Array) -> W.Words:
    """Words in lower case without ASCII punctuation, or letters where a script has no spaces."""
    texts = W.filled(texts)
    if pc.any(pc.match_substring_regex(texts, UNSPACED)).as_py():
        texts = pc.replace_substring_regex(texts, UNSPACED, r" \1 ")
    return W.normal_words(texts)


def window_size(n_words: int, threshold: float) -> int:
    """Word pairs per window for an item of ``n_words``.

    An edited word costs up to five shingles, so the threshold bounds the
    edits; the longest unedited run then holds an aligned window of this size.
    """
    lost = int((1 - threshold) * max(1, n_words - SHINGLE + 1) + 1e-9)
    run = (n_words - lost) // (lost // SHINGLE + 1)
    return (run - STRIDE) // STRIDE * STRIDE


def bit_counts(pairs: np.ndarray) -> np.ndarray:
    """For every STRIDE word pairs, how many have each hash bit set."""
    n = len(pairs) // STRIDE
    bits = np.unpackbits(pairs[:n * STRIDE].view(np.uint8).reshape(-1, 8), axis=1)
    total = bits[0::STRIDE].copy()
    for k in range(1, STRIDE):
        total += bits[k::STRIDE]
    return total


def fingerprints(counts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` word pairs from every STRIDE-th one, by their bit counts."""
    steps = size // STRIDE
    n = len(counts) - steps + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = counts[:n].astype(np.uint8 if size < 256 else np.uint32)
    for k in range(1, steps):
        total += counts[k:n + k]
    return np.packbits(total > size // 2, axis=1).view(np.uint64).ravel()


@dataclass
class ItemIndex:
    """Fingerprints of all items for one window size, found by equal blocks."""

    size: int
    prints: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self.orders, self.keys, self.seen = [], [], []
        for block in range(BLOCKS):
            keys = self.block(self.prints, block)
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << BLOCK_BITS, bool)
            seen[keys] = True
            self.orders.append(order)
            self.keys.append(keys[order])
            self.seen.append(seen)

    @staticmethod
    def block(prints: np.ndarray, number: int) -> np.ndarray:
        return (prints >> np.uint64(BLOCK_BITS * number)) & np.uint64((1 << BLOCK_BITS) - 1)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (query, entry) pairs at most RADIUS bits apart; pairs may repeat."""
        queries, entries = [], []
        for block in range(BLOCKS):
            keys = self.block(prints, block)
            asked = np.flatnonzero(self.seen[block][keys])
            low = np.searchsorted(self.keys[block], keys[asked], "left")
            counts = np.searchsorted(self.keys[block], keys[asked], "right") - low
            query = np.repeat(asked, counts)
            inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            entry = self.orders[block][np.repeat(low, counts) + inside]
            close = np.bitwise_count(prints[query] ^ self.prints[entry]) <= RADIUS
            queries.append(query[close])
            entries.append(entry[close])
        return np.concatenate(queries), np.concatenate(entries)


class Benchmark:
    """A block of benchmark items, small enough for every task to hold."""

    def __init__(self, texts: pa.Array, threshold: float):
        self.threshold = threshold
        words = split_words(texts)
        hashes, bounds = words.hashes(), words.bounds
        self.lengths = words.counts
        self.shingles = [shingle_weights(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        found: dict[int, list] = {}
        self.short: dict[int, dict[int, list[int]]] = {}  # number of words, their hash, items
        for item, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            size = window_size(b - a, threshold)
            if size < STRIDE:
                if b > a:
                    whole = int(W.gram_hashes(hashes[a:b], b - a)[0])
                    self.short.setdefault(int(b - a), {}).setdefault(whole, []).append(item)
                continue
            pairs = W.gram_hashes(hashes[a:b], 2)
            for offset in range(len(pairs) - size + 1):
                found.setdefault(size, []).append(
                    (fingerprints(bit_counts(pairs[offset:offset + size]), size)[0], item, offset))
        self.indexes = [ItemIndex(size, *(np.array(column, dtype) for column, dtype in zip(
            zip(*rows), (np.uint64, np.int64, np.int64)))) for size, rows in sorted(found.items())]

    def leaks(self, texts: pa.Array) -> list[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of the best place of each leaked item."""
        words = split_words(texts)
        hashes, bounds = words.hashes(), words.bounds
        counts = bit_counts(W.gram_hashes(hashes, 2))
        places = set(self.whole_items(hashes, bounds))
        for index in self.indexes:
            query, entry = index.near(fingerprints(counts, index.size))
            start = query * STRIDE
            text = np.searchsorted(bounds, start, "right") - 1
            places.update(zip(text.tolist(), index.items[entry].tolist(),
                              (start - index.offsets[entry]).tolist()))
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for text, item, start in places:
            start = max(start, int(bounds[text]))
            end = min(start + int(self.lengths[item]), int(bounds[text + 1]))
            similarity = found_share(self.shingles[item], shingle_weights(hashes[start:end]))
            if similarity >= self.threshold:
                place = (similarity, int(bounds[text]) - start)
                best[text, item] = max(best.get((text, item), place), place)
        return [(text, item, similarity, -start) for (text, item), (similarity, start) in sorted(best.items())]

    def whole_items(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, first word) of the first place of each short item in each text."""
        for n_words, items in self.short.items():
            starts = W.gram_starts(bounds, n_words)
            grams = W.gram_hashes(hashes, n_words)[starts]
            known = np.array(sorted(items), np.uint64)
            place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            hits = np.flatnonzero(known[place] == grams)
            text = np.searchsorted(bounds, starts[hits], "right") - 1
            _, first = np.unique(text * len(known) + place[hits], return_index=True)
            for i in first.tolist():
                for item in items[int(known[place[hits[i]]])]:
                    yield int(text[i]), item, int(starts[hits[i]])


def shingle_weights(hashes: np.ndarray) -> Counter:
    """How often each shingle occurs; shorter texts are one shingle."""
    return Counter(W.gram_hashes(hashes, min(SHINGLE, max(1, len(hashes)))).tolist())


def found_share(item: Counter, place: Counter) -> float:
    """Share of the item's weighted shingles that the place holds."""
    return sum(min(n, place[s]) for s, n in item.items()) / max(1, item.total())


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document and leaked benchmark item.

    Columns: ``doc_id``, ``item_id``, ``similarity`` (share of the item's
    shingles found together), ``first_word`` of the passage and its ``n_words``.
    Documents are read once per ``block_bytes`` of benchmark text, so a task
    never holds more of it. Null or empty texts leak nothing; repeated document
    rows are reported once each. Items of up to seven words leak wherever all
    their words stand in a row, so very common phrases are no use as items.
    In scripts without spaces each letter counts as a word.
    """
    items = benchmark.where(F.length(text) > 0).select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    n_blocks = int(-(-size // block_bytes)) or 1
    id_type = docs.schema[doc_id].dataType.simpleString()
    item_type = benchmark.schema[item_id].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, similarity double, first_word long, n_words long"
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = None
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).toArrow().combine_chunks()
        ids = part.column("item_id").to_pylist()
        known = Benchmark(pa.array(part.column("text").to_pylist(), pa.string()), threshold)

        def search(batches, known=known, ids=ids):
            for chunk in W.chunks(batches):
                rows = known.leaks(chunk.column("text"))
                doc_ids = chunk.column("doc_id")
                yield pa.RecordBatch.from_arrays([
                    doc_ids.take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([ids[r[1]] for r in rows], part.schema.field("item_id").type),
                    pa.array([r[2] for r in rows], pa.float64()),
                    pa.array([r[3] for r in rows], pa.int64()),
                    pa.array([int(known.lengths[r[1]]) for r in rows], pa.int64())],
                    names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        result = texts.mapInArrow(search, schema)
        found = result if found is None else found.unionByName(result)
    return found
