"""Vectorised word handling for batches of texts inside Spark tasks.

Texts arrive as Arrow string arrays. They are split into words once, each
distinct word is handled once (hashing, tokenising, scoring), and per-text
figures come from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 4 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of several texts: text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, equal for equal words everywhere."""
        return hash_strings(self.vocabulary, seed)[self.codes]


def chunks(batches, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of record batches holding about ``chunk_bytes`` of text each."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def filled(texts: pa.Array) -> pa.Array:
    """Texts with nulls as empty texts."""
    return pc.fill_null(texts.cast(pa.string()), "")


def split_items(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, separated by ASCII white space, and each text's bounds."""
    parts = pc.ascii_split_whitespace(filled(texts))
    items, bounds = parts.flatten(), parts.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    real = pc.greater(pc.binary_length(items), 0).to_numpy(zero_copy_only=False)
    if not real.all():  # white space at a text's ends leaves empty items
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
        items = items.filter(pa.array(real))
    return items, bounds


def split_words(texts: pa.Array) -> Words:
    """Words of each text with a code per distinct word; nulls have none."""
    items, bounds = split_items(texts)
    coded = items.dictionary_encode()
    return Words(coded.indices.to_numpy(), bounds, coded.dictionary)


_letters = np.arange(256, dtype=np.uint8)
_letters[[b for b in range(128) if not chr(b).isalnum()]] = 32


def normal_words(texts: pa.Array) -> Words:
    """Words in lower case without ASCII punctuation."""
    return split_words(replace_bytes(pc.utf8_lower(filled(texts)), _letters))


def join_words(items: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The words of each text joined by one space."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), items), " ")


def replace_bytes(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Texts with each byte mapped through ``table`` (ASCII to ASCII only)."""
    texts = pa.concat_arrays([filled(texts)])
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    mapped = table[np.frombuffer(data, np.uint8)]
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped), None, 0, texts.offset)


def byte_sums(texts: pa.Array, flags: np.ndarray) -> np.ndarray:
    """Per text, the number of bytes whose entry in ``flags`` is true."""
    texts = filled(texts)
    data, bounds = string_bytes(texts)
    return np.diff(np.concatenate([[0], np.cumsum(flags[data], dtype=np.int64)])[bounds])


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the bounds of each string in them."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.cast(pa.string()).buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), bounds
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse, at least ``n`` of each."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, equal for equal contents."""
    up, down = _power_tables(len(values) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, bounds = string_bytes(strings)
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64((0xD1342543DE82EF95 + 2 * seed) & _MASK))
    return range_hashes(letters[data], bounds[:-1], bounds[1:])


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words starting at each position that has so many after it."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_MULTIPLIER) + hashes[k:k + count]
    return mix(total)


def gram_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """Positions at which ``n`` words of one text start."""
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
    return first + np.arange(counts.sum())


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values starting at each position."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as Spark's signed longs."""
    return pa.array(values.view(np.int64))


def list_owner(lists: pa.Array) -> np.ndarray:
    """For each item of a list column, flattened, the row it belongs to."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes)


def subwords(vocabulary: pa.Array, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the byte n-grams of each word, its borders included, and each one's word."""
    if not len(vocabulary):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data, bounds = string_bytes(pc.binary_join_element_wise("", vocabulary, "", " "))
    values = mix(np.arange(1, 257, dtype=np.uint64))[data]
    grams, owners = [], []
    for n in sizes:
        starts = gram_starts(bounds, n)
        grams.append(gram_hashes(values, n)[starts])
        owners.append(np.repeat(np.arange(len(vocabulary)), np.maximum(np.diff(bounds) - n + 1, 0)))
    return np.concatenate(grams), np.concatenate(owners)


def word_starts(vocabulary: pa.Array, sizes: range) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of each word, its borders included, and each one's word; they differ from inner n-grams."""
    if not len(vocabulary):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data, bounds = string_bytes(pc.binary_join_element_wise(" ", vocabulary, " ", ""))
    values = mix(np.arange(257, 513, dtype=np.uint64))[data]
    words = [np.flatnonzero(np.diff(bounds) >= n) for n in sizes]
    return np.concatenate([gram_hashes(values, n)[bounds[w]] for n, w in zip(sizes, words)]), np.concatenate(words)
