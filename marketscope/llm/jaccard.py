"""Near-duplicate documents by exact Jaccard similarity of word shingles.

1. Every document becomes its set of distinct shingles. Documents with equal
   sets collapse to the one with the smallest id.
2. Documents that share a MinHash key are brought together. So many keys are
   used that two documents at the threshold share none with a chance of less
   than one in a billion. This only decides which documents meet in a task.
3. Each task holds a block of documents as an inverted index and answers a
   T-occurrence query for every one of them: short inverted lists are merged and
   counted, the long ones are only probed for the documents that can still
   reach the overlap which the threshold requires (DivideSkip).
4. The links are joined into components.

A cluster too large for one block is split into parts. Each part also holds the
documents that share the most keys with its own, which ties groups of copies
together across parts. Documents still unconnected then meet across parts where
a link is possible: two sets at the threshold share one of their rarest
shingles (prefix filter), so no link between components is lost and documents
that only have a template in common do not meet. No block holds more than the
documents of two parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W
from marketscope.llm.components import connected_components
from marketscope.llm.storage import stored

KEY_HASHES = 4
MISS_CHANCE = 1e-9
#: Documents and words of the index that one task builds at a time.
BLOCK_DOCS = 1000
BLOCK_WORDS = 2_000_000
#: Counters that tell frequent shingles from rare ones.
COUNTERS = 1 << 18


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in ascending order, and their bounds.

    Words are compared with A-Z lower-cased; a text with fewer than ``n`` words
    is one shingle, one without words has none.
    """
    words = W.split_words(pc.ascii_lower(W.filled(texts)))
    hashes = words.hashes()
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    starts = W.gram_starts(words.bounds, n)
    grams = np.concatenate([W.gram_hashes(hashes, n)[starts],
                            W.range_hashes(hashes, words.bounds[short], words.bounds[short + 1])])
    owner = np.concatenate([np.searchsorted(words.bounds, starts, "right") - 1, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def key_count(threshold: float) -> int:
    """Keys needed to keep the chance of missing a link below MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold ** KEY_HASHES))


def minhash_keys(grams: np.ndarray, starts: np.ndarray, n_keys: int) -> np.ndarray:
    """For each non-empty set, ``n_keys`` hashes of KEY_HASHES minimum values each."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    numbers = W.mix(np.arange(1, 2 * n_keys * KEY_HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(-1, 2)
    keys = np.zeros((len(starts), n_keys), np.uint64)
    for i, (mask, factor) in enumerate(numbers):
        smallest = np.minimum.reduceat((low ^ mask) * (factor | np.uint32(1)), starts)
        keys[:, i // KEY_HASHES] = W.mix(keys[:, i // KEY_HASHES] + smallest + np.uint64(i + 1))
    return keys


def describe_sets(batches, n: int, n_keys: int):
    """Per document: the size of its shingle set, two hashes of the set, and its keys."""
    for chunk in W.chunks(batches):
        grams, bounds = shingle_sets(chunk.column("text"), n)
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        whole = np.zeros((2, len(sizes)), np.uint64)
        keys = np.empty((0, n_keys), np.uint64)
        if len(full):
            whole[0, full] = np.add.reduceat(grams, bounds[full])
            whole[1, full] = np.bitwise_xor.reduceat(W.mix(grams), bounds[full])
            keys = minhash_keys(grams, bounds[full], n_keys)
        key_bounds = np.concatenate([[0], np.cumsum(sizes > 0)]) * n_keys
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id"), pa.array(sizes), W.as_long(whole[0]), W.as_long(whole[1]),
            pa.ListArray.from_arrays(pa.array(key_bounds.astype(np.int32)), W.as_long(keys.ravel()))],
            names=["doc_id", "n_shingles", "set_sum", "set_xor", "keys"])


class ShingleIndex:
    """Inverted lists over a block of shingle sets."""

    def __init__(self, grams: np.ndarray, bounds: np.ndarray, percent: int):
        self.percent, self.sizes = percent, np.diff(bounds)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(grams, kind="stable")  # documents ascend within each list
        self.documents = owner[order]
        new = np.ones(len(grams), bool)
        new[1:] = grams[order][1:] != grams[order][:-1]
        self.lists = np.append(np.flatnonzero(new), len(grams))
        self.list_of = np.empty(len(grams), np.int64)
        self.list_of[order] = np.cumsum(new) - 1
        self.bounds = bounds

    def linked(self, document: int) -> np.ndarray:
        """Later documents of the block that reach the threshold with this one."""
        lists = self.list_of[self.bounds[document]:self.bounds[document + 1]]
        lengths = self.lists[lists + 1] - self.lists[lists]
        size = len(lists)
        least = -(-self.percent * size // 100)  # a partner is no smaller, and shares so many
        shared = lists[lengths > 1]
        if len(shared) < least:
            return np.empty(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        # Lists far longer than the usual one are probed, not merged; at most
        # least - 1 of them, so that every partner stands in a merged list.
        usual = lengths[order[size // 2]]
        n_long = min(int((lengths > 8 * usual).sum()), least - 1)
        merged, probed = lists[order[:size - n_long]], lists[order[size - n_long:]]
        counts = np.bincount(self._members(merged), minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - n_long)
        found = found[found > document]
        for number in probed:
            members = self.documents[self.lists[number]:self.lists[number + 1]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts[found] += members[place] == found
        overlap = counts[found]
        return found[overlap * (100 + self.percent) >= self.percent * (size + self.sizes[found])]

    def _members(self, lists: np.ndarray) -> np.ndarray:
        starts, lengths = self.lists[lists], self.lists[lists + 1] - self.lists[lists]
        first = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return self.documents[first + np.arange(lengths.sum())]


def search_blocks(batches, n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within each block of documents; clusters arrive together."""
    held: list[pa.RecordBatch] = []
    docs = size = 0
    last = None

    def links():
        table = pa.Table.from_batches(held).combine_chunks()
        grams, bounds = shingle_sets(table.column("text").combine_chunks(), n)
        order = np.argsort(np.diff(bounds), kind="stable")  # partners with no fewer shingles come later
        starts, sizes = bounds[:-1][order], np.diff(bounds)[order]
        new_bounds = np.concatenate([[0], np.cumsum(sizes)])
        grams = grams[np.repeat(starts - new_bounds[:-1], sizes) + np.arange(len(grams))]
        index = ShingleIndex(grams, new_bounds, percent)
        pairs = [(i, j) for i in range(len(order)) for j in spanning(index.linked(i), i)]
        ids = table.column("doc_id").combine_chunks().take(pa.array(order))
        return pa.RecordBatch.from_arrays([ids.take(pa.array([p[k] for p in pairs], pa.int64())) for k in (0, 1)],
                                          names=["a", "b"])

    root: dict[int, int] = {}

    def find(i: int) -> int:
        while root.setdefault(i, i) != i:
            root[i] = i = root[root[i]]
        return i

    def spanning(partners: np.ndarray, i: int) -> Iterator[int]:
        """The partners not yet connected with ``i``; links inside a component add nothing."""
        for j in partners.tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                yield j

    for batch in batches:
        blocks = batch.column("block").to_pylist()
        words = pc.divide(pc.binary_length(batch.column("text")), 6).to_pylist()
        start = 0
        for i, block in enumerate(blocks):
            if block != last and (docs >= BLOCK_DOCS or size >= BLOCK_WORDS):
                held.append(batch.slice(start, i - start))
                yield links()
                held, start, docs, size = [], i, 0, 0
                root.clear()
            last, docs, size = block, docs + 1, size + words[i]
        held.append(batch.slice(start))
    if docs:
        yield links()


def count_shingles(batches, n: int) -> Iterator[pa.RecordBatch]:
    """How many sets hold the shingles of each counter."""
    totals = np.zeros(COUNTERS, np.int64)
    for chunk in W.chunks(batches):
        grams, _ = shingle_sets(chunk.column("text"), n)
        totals += np.bincount(counter_of(grams), minlength=COUNTERS)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["counter", "n"])


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(COUNTERS)).astype(np.int64)


def rare_shingles(batches, n: int, percent: int, totals: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, so many that linked sets share one of them.

    The smaller set of a link even has it among its ``first`` ones, which are fewer.
    """
    for chunk in W.chunks(batches):
        grams, bounds = shingle_sets(chunk.column("text"), n)
        owner = np.repeat(np.arange(chunk.num_rows), np.diff(bounds))
        order = np.lexsort((grams, totals[counter_of(grams)], owner))
        rank, size = np.arange(len(grams)) - bounds[owner], np.diff(bounds)[owner]
        rare = rank <= size - -(-percent * size // 100)
        first = rank <= size - -(-2 * percent * size // (100 + percent))
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id").take(pa.array(owner[rare])), W.as_long(grams[order][rare]), pa.array(first[rare])],
            names=["node", "gram", "first"])


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Each document with its group of near duplicates.

    Two documents link when the Jaccard similarity of their sets of ``n``-word
    shingles is at least ``percent`` / 100. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable over links. Documents
    without words (null, empty or blank texts) link with nothing. Rows that
    share an id are one document with several texts; rows without an id come
    back without a component.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    n_keys = key_count(percent / 100)
    sets = stored(texts.mapInArrow(
        lambda batches: describe_sets(batches, n, n_keys),
        f"doc_id {id_type}, n_shingles long, set_sum long, set_xor long, keys array<long>"), "shingle-sets")

    same_set = ["set_sum", "set_xor", "n_shingles"]
    known = sets.where("n_shingles > 0 and doc_id is not null")
    owners = known.groupBy(*same_set).agg(F.min("doc_id").alias("owner"))
    named = stored(known.join(owners, same_set).select("doc_id", "owner", "n_shingles", "keys"), "set-owners")
    keys = named.where("doc_id = owner").select("owner", F.posexplode("keys").alias("number", "key"))
    leads = keys.groupBy("number", "key").agg(F.min("owner").alias("lead"), F.max("owner").alias("last"))
    meetings = (keys.join(leads.where("lead < last"), ["number", "key"]).where("owner > lead")
                .groupBy(F.col("owner").alias("a"), F.col("lead").alias("b")).agg(F.count("*").alias("n")))
    meetings = stored(meetings, "shared-keys")
    clusters = stored(connected_components(meetings), "clusters")
    links = _links(texts, clusters, meetings, n, percent)
    # An id with several texts ties their owners together.
    several = (named.groupBy("doc_id").agg(F.min("owner").alias("b"), F.max("owner").alias("last")).where("b < last"))
    same_id = named.join(several, "doc_id").where("owner > b").select(F.col("owner").alias("a"), "b")
    groups = connected_components(links.unionByName(same_id))
    grouped = (named.join(groups, F.col("owner") == F.col("node"), "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "owner").alias("component_id")))
    alone = sets.where("n_shingles = 0 or doc_id is null")
    return grouped.unionByName(alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _links(texts: DataFrame, clusters: DataFrame, meetings: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the documents of each cluster, enough to connect its components."""
    # Few documents have a possible partner; only their texts are read again.
    texts = stored(texts.join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "candidate-texts")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BLOCK_DOCS)
    parted = clusters.join(sizes, "component").select(
        "node", "component", parts.alias("parts"), F.pmod(F.xxhash64("node"), parts).alias("part"))
    large = parted.where("parts > 1")
    # At most one more row per document: the one that shares the most keys with it.
    closest = (meetings.join(large, F.col("a") == F.col("node")).groupBy("a", "component", "part")
               .agg(F.max_by("b", F.struct("n", "b")).alias("node")))
    members = parted.select("node", "component", "part").unionByName(closest.select("node", "component", "part"))
    links = stored(_search(texts, members.select("node", F.xxhash64("component", "part").alias("block")), n, percent),
                   "block-links")
    if large.isEmpty():
        return links

    reached = connected_components(links).withColumnRenamed("component", "found")
    large = stored(large.join(reached, "node", "left").select(
        "node", "component", "part", F.coalesce("found", "node").alias("found")), "large-clusters")
    unsettled = large.groupBy("component").agg(F.min("found").alias("low"), F.max("found").alias("high")).where("low < high")
    large = large.join(unsettled, "component", "left_semi")
    if large.isEmpty():
        return links
    across = _members_across_parts(texts, large, n, percent)
    return links.unionByName(_search(texts, across, n, percent))


def _search(texts: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each block of ``members`` (node, block)."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return (texts.join(members.distinct(), F.col("doc_id") == F.col("node")).select("doc_id", "text", "block")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda batches: search_blocks(batches, n, percent), f"a {id_type}, b {id_type}"))


def _members_across_parts(texts: DataFrame, large: DataFrame, n: int, percent: int) -> DataFrame:
    """(node, block) with a block for each two parts that may hold a missing link.

    ``large`` has the component, part and group found so far of each document. A
    document joins the block of its own and another part if that part holds a
    document of another group that shares one of the rare shingles.
    """
    texts = texts.join(large.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    counts = (texts.mapInArrow(lambda batches: count_shingles(batches, n), "counter long, n long")
              .groupBy("counter").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(COUNTERS, np.int64)
    totals[counts.column("counter").to_numpy()] = counts.column("n").to_numpy()

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rare = texts.mapInArrow(lambda batches: rare_shingles(batches, n, percent, totals),
                            f"node {id_type}, gram long, first boolean")
    rare = stored(rare.join(large, "node"), "rare-shingles")
    key = ["component", "gram"]
    span = lambda found, name: [F.min(found).alias(f"{name}_low"), F.max(found).alias(f"{name}_high")]
    firsts = F.when(F.col("first"), F.col("found"))
    shared = rare.groupBy(*key).agg(*span("found", "any"), F.max("first").alias("met")).where("met and any_low < any_high")
    rare = stored(rare.join(shared.select(*key), key, "left_semi"), "shared-shingles")
    there = rare.groupBy(*key, F.col("part").alias("other")).agg(*span("found", "any"), *span(firsts, "first"))
    partner = F.expr("""part <> other and (first and (any_low <> found or any_high <> found)
                        or first_low <> found or first_high <> found)""")
    return rare.join(there, key).where(partner).select(
        "node", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block")).distinct()
