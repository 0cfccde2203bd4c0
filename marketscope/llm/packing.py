"""Packing documents with their lexical neighbours into training sequences.

Documents are tokenised once and sorted by a MinHash of their tokens, which
puts texts with common vocabulary side by side. The order is cut into shards
that fit into a task. Each shard has a BM25 index with corpus-wide document
frequencies; a sequence starts with one document and is filled with the best
unused neighbours. The last one is cut where the sequence is full and goes on
in the next, so only a shard's last tokens need shorter sequences; these have
lengths that are powers of two, and nothing is padded.
"""

from __future__ import annotations

import os
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W
from marketscope.llm.storage import stored

SHARD_TOKENS = 1 << 20
TOKENISE_BYTES = 2 << 20
#: Memory for runs that are known with their ids.
KNOWN_BYTES = 48 << 20
COMMON = 8


class RunTokenizer:
    """Tokenises each distinct run of characters once and remembers the ids.

    Runs without white space are tokenised alone or, if they are letters only,
    many at a time; the tokenizer's word-end tokens then tell them apart.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(file)
        vocabulary = self.tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self):
        self.known, self.ids, self.bounds = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def lookup(self, runs: pa.Array) -> np.ndarray:
        """The place of each distinct run in ``ids`` and ``bounds``."""
        if self.known.nbytes + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        places = pc.fill_null(pc.index_in(runs, self.known), -1).to_numpy().astype(np.int64)
        unknown = np.flatnonzero(places < 0)
        letters = pc.match_substring_regex(runs.take(pa.array(unknown)), r"^\pL+$").to_numpy(zero_copy_only=False)
        found = []
        for new, together in ((unknown[letters], True), (unknown[~letters], False)):
            places[new] = len(self.known) + sum(len(f[0]) for f in found) + np.arange(len(new))
            found += [self._learn(runs.take(pa.array(new[start:start + 5000])), together) for start in range(0, len(new), 5000)]
        if found:
            runs_read, ids, sizes = zip(*found)
            self.known = pa.concat_arrays([self.known, *runs_read])
            self.ids = np.concatenate([self.ids, *ids])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(sizes))])
        return places

    def _learn(self, runs: pa.Array, together: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The runs with their ids and the number of ids of each."""
        texts = runs.to_pylist()
        if together:
            ids = np.array(self._encode([" ".join(texts)])[0], np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(texts):
                return runs, ids, np.diff(ends, prepend=0)
        lists = self._encode(texts)
        return runs, np.array([i for found in lists for i in found], np.uint32), np.array([len(x) for x in lists], np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def token_ids(tokenizer: RunTokenizer, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end_id``, and each text's bounds.

    The tokenizer must treat white space as a border, letters before punctuation
    as a run of their own, and ASCII capitals as small letters.
    """
    words = W.split_words(texts)
    vocabulary = composed(words.vocabulary)
    # Capitals read as small letters, but may not turn a word into a special token.
    vocabulary = pc.if_else(pc.match_substring(vocabulary, "<|"), vocabulary, pc.ascii_lower(vocabulary))
    split = pc.replace_substring_regex(vocabulary, r"^(\pL+)([!-/:-@\[-`{-~])", r"\1 \2")
    parts, part_bounds = W.split_items(split)
    coded = parts.dictionary_encode()
    places = tokenizer.lookup(coded.dictionary)
    # Ids by part, then by word, then by text.
    word_ids, word_bounds = gather(tokenizer.ids, tokenizer.bounds, places[coded.indices.to_numpy()], part_bounds)
    ids, text_bounds = gather(word_ids, word_bounds, words.codes, words.bounds)
    return np.insert(ids, text_bounds[1:], end_id), text_bounds + np.arange(len(text_bounds))


def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode's composed form. (Arrow's own function leaves accents apart.)"""
    plain = pc.string_is_ascii(texts).to_numpy(zero_copy_only=False)
    accented = pa.array([unicodedata.normalize("NFC", t) for t in texts.filter(pa.array(~plain)).to_pylist()], pa.string())
    return pc.replace_with_mask(texts, pa.array(~plain), accented)


def gather(values, bounds, codes, groups) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the value lists named by ``codes``; also the bounds of each group of codes."""
    sizes = np.diff(bounds)[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return values[np.repeat(bounds[codes] - ends[:-1], sizes) + np.arange(ends[-1])], ends[groups]


def tokenise(batches, tokenizer_file: str, end_id: int):
    """Per document: its ids as bytes and two MinHash values to sort by."""
    tokenizer = RunTokenizer(tokenizer_file)
    places = W.mix(np.arange(1, max(tokenizer.size, end_id + 1) + 1, dtype=np.uint64))
    width = np.uint16 if len(places) <= 1 << 16 else np.uint32
    for chunk in W.chunks(batches, chunk_bytes=TOKENISE_BYTES):
        ids, bounds = token_ids(tokenizer, chunk.column("text"), end_id)
        data = pa.py_buffer(ids.astype(width))
        offsets = pa.py_buffer((bounds * width().itemsize).astype(np.int32))
        order = places[ids]
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id"), pa.Array.from_buffers(pa.binary(), chunk.num_rows, [None, offsets, data]),
            pa.array(np.full(chunk.num_rows, width().itemsize, np.int32)),
            W.as_long(np.minimum.reduceat(order, bounds[:-1])),
            W.as_long(np.minimum.reduceat(~order, bounds[:-1]))],
            names=["doc_id", "ids", "width", "likeness", "likeness2"])


def read_ids(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), np.uint16 if width == 2 else np.uint32)
            for ids, width in zip(batch.column("ids"), batch.column("width").to_pylist())]


def count_documents(batches):
    """(token, number of documents that hold it)."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in read_ids(batch):
            top = int(ids.max()) + 1
            if top > len(total):
                total = np.concatenate([total, np.zeros(top - len(total), np.int64)])
            held = np.zeros(len(total), bool)
            held[ids] = True
            total += held
    tokens = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(total[tokens])], names=["token", "n"])


class NeighbourIndex:
    """BM25 over the documents of one shard.

    Tokens that many of them hold have a column of a matrix instead of a list, which is
    quicker to add up. The matrix is at most COMMON times as large as all lists together.
    """

    def __init__(self, documents: list[np.ndarray], weights: np.ndarray, k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(d) for d in documents])
        owner, tokens = np.repeat(np.arange(len(documents)), lengths), np.concatenate(documents).astype(np.int64)
        keys, counts = np.unique(tokens * len(documents) + owner, return_counts=True)
        tokens, owner = np.divmod(keys, len(documents))
        norm = k1 * (1 - b + b * lengths / lengths.mean())
        scores = weights[tokens] * counts * (k1 + 1) / (counts + norm[owner])
        common = np.bincount(tokens, minlength=len(weights)) * COMMON > len(documents)
        column, many = np.cumsum(common) - 1, common[tokens]
        self.matrix = np.zeros((len(documents), int(common.sum())), np.float32)
        self.matrix[owner[many], column[tokens[many]]] = scores[many]
        tokens, self.documents, self.scores = tokens[~many], owner[~many], scores[~many]
        self.lists = np.searchsorted(tokens, np.arange(len(weights) + 1))
        order = np.argsort(self.documents, kind="stable")
        self.terms, self.term_bounds = tokens[order], np.searchsorted(self.documents[order], np.arange(len(documents) + 1))
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, document: int) -> np.ndarray:
        """Unused documents, the best match first."""
        terms = self.terms[self.term_bounds[document]:self.term_bounds[document + 1]]
        sizes = self.lists[terms + 1] - self.lists[terms]
        first = np.repeat(self.lists[terms] - (np.cumsum(sizes) - sizes), sizes)
        places = first + np.arange(sizes.sum())
        scores = np.bincount(self.documents[places], self.scores[places], len(self.unused))
        scores = scores + self.matrix @ (self.matrix[document] > 0).astype(np.float32)
        unused = np.flatnonzero(self.unused)
        return unused[np.argsort(-scores[unused], kind="stable")]


def fill_sequences(documents: list[np.ndarray], weights: np.ndarray, length: int):
    """Pieces (document, start, size, sequence, offset) that place every token once."""
    index = NeighbourIndex(documents, weights)
    order = iter(range(len(documents)))
    left, sequence = sum(map(len, documents)), 0
    document, start = None, 0

    def next_unused(candidates) -> int:
        found = next(int(d) for d in candidates if index.unused[d])
        index.unused[found] = False
        return found

    while left:
        room = length if left >= length else 1 << (left.bit_length() - 1)
        if document is None:
            document, start = next_unused(order), 0
        offset, candidates = 0, None
        seed = document
        while offset < room:
            if document is None:
                candidates = iter(index.neighbours(seed)) if candidates is None else candidates
                document, start = next_unused(candidates), 0
            size = min(room - offset, len(documents[document]) - start)
            yield document, start, size, sequence, offset
            offset, start = offset + size, start + size
            if start == len(documents[document]):
                document = None
        left -= room
        sequence += 1


def pack_shards(batches, weights: np.ndarray, length: int):
    """Cut the sorted documents into shards and pack each of them."""
    held, ids, n_tokens, first = [], [], 0, TaskContext.get().partitionId() << 36

    def packed():
        nonlocal first
        doc_ids = pa.chunked_array(held).combine_chunks()
        rows = np.array(list(fill_sequences(ids, weights, length)), np.int64)
        document, start, size, sequence, offset = rows.T
        pieces = [ids[d][s:s + n].astype("<u4").tobytes() for d, s, n in rows[:, :3].tolist()]
        result = pa.RecordBatch.from_arrays([
            doc_ids.take(pa.array(document)), pa.array(start), pa.array(size), pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
            pa.array(np.array([len(i) for i in ids])[document]), pa.array(first + sequence), pa.array(offset),
            pa.array(pieces, pa.binary())],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])
        first += int(sequence.max()) + 1
        return result

    for batch in batches:
        start = 0
        for i, document in enumerate(read_ids(batch)):
            ids.append(document)
            n_tokens += len(document)
            if n_tokens >= SHARD_TOKENS:
                held.append(batch.column("doc_id").slice(start, i + 1 - start))
                yield packed()
                held, ids, n_tokens, start = [], [], 0, i + 1
        held.append(batch.column("doc_id").slice(start))
    if ids:
        yield packed()


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents, placed into sequences of ``length`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence) and ``ids`` (the piece, little-endian 32-bit). Every document ends
    with ``end_id``, so null and empty texts are one token long. Repeated rows
    are packed each.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    tokens = stored(texts.mapInArrow(
        lambda batches: tokenise(batches, tokenizer_file, end_id),
        f"doc_id {id_type}, ids binary, width int, likeness long, likeness2 long"), "tokens")
    counts = (tokens.select("ids", "width").mapInArrow(count_documents, "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).toPandas())  # one row per token of the vocabulary
    size = tokens.agg(F.count("*").alias("n"), F.sum(F.octet_length("ids") / F.col("width")).alias("tokens")).first()
    weights = np.zeros(int(counts["token"].max()) + 1 if len(counts) else 1)
    weights[counts["token"]] = np.log1p((size["n"] - counts["n"] + 0.5) / (counts["n"] + 0.5))
    n_parts = max(1, round((size["tokens"] or 0) / (2 * SHARD_TOKENS)))
    return (tokens.repartitionByRange(n_parts, "likeness", "likeness2", F.xxhash64("doc_id"))
            .sortWithinPartitions("likeness", "likeness2", "doc_id").select("doc_id", "ids", "width")
            .mapInArrow(lambda batches: pack_shards(batches, weights, length),
                        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, "
                        "sequence_id long, offset long, ids binary"))
