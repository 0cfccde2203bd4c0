"""Removing long passages that an earlier document already holds.

Seeds are winnowed: of the five-word sequences in every window of
``min_words`` words, the one with the smallest hash is its anchor, so equal
windows in two documents have equal anchors. Consecutive windows with one
anchor form a run, and runs are compared in two steps:

1. Documents are joined on the anchors. An anchor found in one document only
   ends there, which is the fate of most text.
2. Matches are extended both ways around a shared anchor. A run that an
   earlier document holds in full is a repeat. Where runs around one anchor
   differ, the first document of each distinct run gives its single windows,
   and equal windows are repeats.

Overlapping repeats merge into maximal ones when words are marked. A passage
that very many documents hold costs one row per document and run, never a pair
of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W
from marketscope.llm.storage import stored

SEED_WORDS = 5


def window_anchors(hashes: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window within one text and the hash of its anchor."""
    seed = min(SEED_WORDS, min_words)
    starts = W.gram_starts(bounds, min_words)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    return starts, W.sliding_min(W.gram_hashes(hashes, seed), min_words - seed + 1)[starts]


def find_runs(batches, min_words: int):
    """A row per run of windows that share an anchor."""
    for chunk in W.chunks(batches):
        words = W.split_words(chunk.column("text"))
        hashes = words.hashes()
        starts, anchors = window_anchors(hashes, words.bounds, min_words)
        new = np.ones(len(starts), bool)
        new[1:] = (np.diff(starts) != 1) | (anchors[1:] != anchors[:-1])
        first = np.flatnonzero(new)
        n_windows = np.diff(np.append(first, len(starts)))
        text = np.searchsorted(words.bounds, starts[first], "right") - 1
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id").take(pa.array(text)), W.as_long(anchors[first]),
            W.as_long(W.range_hashes(hashes, starts[first], starts[first] + n_windows + min_words - 1)),
            pa.array((starts[first] - words.bounds[text]).astype(np.int32)), pa.array(n_windows.astype(np.int32))],
            names=["doc_id", "anchor", "run", "first", "n_windows"])


def find_windows(batches, min_words: int):
    """A row per single window of the runs listed with each document."""
    for chunk in W.chunks(batches):
        chunk = chunk.filter(chunk.column("runs").is_valid())
        if not chunk.num_rows:
            continue
        words = W.split_words(chunk.column("text"))
        runs, owner = chunk.column("runs").flatten(), W.list_owner(chunk.column("runs"))
        n_windows = runs.field("n_windows").to_numpy()
        row = np.repeat(np.arange(len(runs)), n_windows)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        first = runs.field("first").to_numpy()[row] + place
        starts = words.bounds[owner[row]] + first
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id").take(pa.array(owner[row])), runs.field("anchor").take(pa.array(row)),
            W.as_long(W.range_hashes(words.hashes(), starts, starts + min_words)),
            pa.array(first.astype(np.int32)), pa.array(np.ones(len(row), np.int32))],
            names=["doc_id", "anchor", "run", "first", "n_windows"])


def drop_words(batches, min_words: int):
    """Each document without the words that its repeats cover."""
    for chunk in W.chunks(batches):
        items, bounds = W.split_items(chunk.column("text"))
        edges = np.zeros(len(items) + 1, np.int64)
        repeats, owner = chunk.column("repeats").flatten(), W.list_owner(chunk.column("repeats"))
        if len(repeats):
            starts = bounds[owner] + repeats.field("first").to_numpy()
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + repeats.field("n_windows").to_numpy() + min_words - 1, -1)
        kept = np.cumsum(edges[:-1]) == 0
        kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        n_words = np.diff(bounds)
        yield pa.RecordBatch.from_arrays([
            chunk.column("doc_id"), pa.array(n_words), pa.array(n_words - np.diff(kept_bounds)),
            W.join_words(items.filter(pa.array(kept)), kept_bounds)],
            names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, min_words: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without passages of ``min_words`` or more words seen earlier.

    A word goes if a window of ``min_words`` consecutive words around it also
    stands in a document with a smaller id. Windows are judged on the input
    texts. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    kept words joined by one space) for every row of ``docs``. Null and empty
    texts have no words. Rows that share an id count as copies of one document
    and are never compared; rows without an id lose nothing.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    run_schema = f"doc_id {id_type}, anchor long, run long, first int, n_windows int"
    runs = texts.mapInArrow(lambda batches: find_runs(batches, min_words), run_schema)
    shared = (runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .where("low < high").select("anchor"))
    seeds = stored(runs.join(shared, "anchor").select(*runs.columns), "shared-seeds")

    owners = seeds.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner"))
    differing = owners.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    owned = seeds.join(owners, ["anchor", "run"])
    undecided = (owned.where("doc_id = owner").join(differing, "anchor").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("anchor", "first", "n_windows")).alias("runs")))
    # Both joins with the texts are outer ones, so they share one shuffle of them.
    windows = stored(texts.join(undecided, "doc_id", "left")
                     .mapInArrow(lambda batches: find_windows(batches, min_words), run_schema), "single-windows")
    window_owners = windows.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner"))
    repeats = (owned.unionByName(windows.join(window_owners, ["anchor", "run"])).where("owner < doc_id")
               .groupBy("doc_id").agg(F.collect_list(F.struct("first", "n_windows")).alias("repeats")))
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        lambda batches: drop_words(batches, min_words),
        f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
