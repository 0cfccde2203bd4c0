"""Compression of vectors to one codebook entry per part, with codebooks found by Lloyd's method.

Each round assigns every part of every vector to the nearest entry and moves the
entries to the mean of their parts. Assignments and exact squared distances are
kept between rounds. Where a part's entry has not moved, its distance still
holds, and the entries that have not moved either cannot have come closer: only
the moved ones are compared with it. All arithmetic is on whole numbers, so
results do not depend on how the rows are dealt to tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm.storage import stored

#: Components are held within this size, which keeps squared distances exact.
LARGEST = 1 << 27
_STATE = "vec_id long, label int, vector binary, codes binary, distances binary"


class VectorCodes(NamedTuple):
    """``codes``: entry indexes and squared error per vector; ``codebooks``: parts x entries x components."""

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: float = 4096.0) -> VectorCodes:
    """Codes for ``vectors`` (vec_id, embedding, label; further columns are ignored).

    A component x counts as floor(``scale`` * x), held within +-2^27. The first
    codebooks are the parts of the ``entries`` smallest vec_ids. A round assigns
    each part to the nearest entry, the lower index on ties, and replaces each
    entry by the floored mean of its parts; an entry without parts stays.

    Vectors are dropped if they are null or empty, hold a null or a number that
    isn't finite, or are not as long as the kept vector with the smallest vec_id.
    Repeated rows count each time. With fewer vectors than ``entries`` the codebooks are as
    much smaller; without any, both results are empty. ``parts`` must divide the length.
    Columns of ``codes``: vec_id, label, codes (binary, one byte per part), error.
    """
    sound = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))).select(
        "vec_id", F.col("label").cast("int").alias("label"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    first = sound.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toPandas()["vector"]
    length = len(first.iloc[0]) if len(first) else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    sound = sound.where(F.size("vector") == length)
    if len(set(map(len, first))) > 1:
        first = sound.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toPandas()["vector"]
    start = _whole(np.array(first.tolist(), float).reshape(-1, length), scale)
    codebooks = start.reshape(len(start), parts, length // parts).transpose(1, 0, 2)
    if not len(start):
        return VectorCodes(sound.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error")), codebooks)

    state = sound.mapInArrow(lambda batches: _encode(batches, scale), _STATE)
    moved, held = np.ones(codebooks.shape[:2], bool), []
    for _ in range(rounds):
        # Kept on the executors' disks; a lost part is computed again from the vectors.
        state = _assigned(state, codebooks, moved).persist(StorageLevel.DISK_ONLY)
        before, codebooks = codebooks, _means(state, codebooks)
        moved = (before != codebooks).any(axis=2)
        for old in held:
            old.unpersist()
        held = [state]
    last = _assigned(state, codebooks, moved)
    codes = stored(last.mapInArrow(_errors, "vec_id long, label int, codes binary, error long"), "vector-codes")
    for old in held:
        old.unpersist()
    return VectorCodes(codes, codebooks)


def _whole(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def _numbers(column: pa.Array, dtype, width: int) -> np.ndarray:
    """Rows of a binary column as a table of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, width)


def _bytes(table: np.ndarray) -> pa.Array:
    """Each row of a table of numbers as one binary value."""
    table = np.ascontiguousarray(table)
    size = table.shape[1] * table.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(size), len(table), [None, pa.py_buffer(table)]).cast(pa.binary())


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _encode(batches, scale: float):
    """Vectors as whole numbers, without assignments yet."""
    for batch in batches:
        if batch.num_rows:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            none = pa.nulls(batch.num_rows, pa.binary())
            yield _batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                          "vector": _bytes(_whole(values, scale).astype(np.int32)), "codes": none, "distances": none})


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with every part at its nearest entry, given which entries ``moved`` since it was made."""
    parts, _, width = codebooks.shape

    def assign(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _numbers(batch.column("vector"), np.int32, parts * width).reshape(-1, parts, width).astype(np.int64)
            new = batch.column("codes").null_count > 0
            codes = np.zeros((len(vectors), parts), np.uint8) if new else _numbers(batch.column("codes"), np.uint8, parts).copy()
            distances = np.zeros((len(vectors), parts), np.int64) if new else _numbers(batch.column("distances"), np.int64, parts).copy()
            for p in range(parts):
                codes[:, p], distances[:, p] = reassign(vectors[:, p], codebooks[p], moved[p], codes[:, p], distances[:, p])
            yield _batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"), "vector": batch.column("vector"),
                          "codes": _bytes(codes), "distances": _bytes(distances)})

    return state.mapInArrow(assign, _STATE)


def reassign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each vector and its squared distance, lower indexes first.

    ``codes`` and ``distances`` hold for the entries before those in ``moved`` changed.
    """
    codes, distances = codes.astype(np.int64), distances.copy()
    lost = moved[codes]  # these are compared with all entries
    codes[lost], distances[lost] = len(entries), np.iinfo(np.int64).max
    for e, entry in enumerate(entries):
        rows = slice(None) if moved[e] else np.flatnonzero(lost)
        gaps = vectors[rows] - entry
        found = np.einsum("ij,ij->i", gaps, gaps)
        closer = (found < distances[rows]) | ((found == distances[rows]) & (e < codes[rows]))
        codes[rows], distances[rows] = np.where(closer, e, codes[rows]), np.where(closer, found, distances[rows])
    return codes, distances


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The floored mean of each entry's parts; tasks send one sum per entry."""
    parts, entries, width = codebooks.shape

    def sums(batches):
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            vectors = _numbers(batch.column("vector"), np.int32, parts * width).reshape(-1, parts, width)
            codes = _numbers(batch.column("codes"), np.uint8, parts)
            for p in range(parts):
                count[p] += np.bincount(codes[:, p], minlength=entries)
                order = np.argsort(codes[:, p], kind="stable")
                present, starts = np.unique(codes[order, p], return_index=True)
                if len(present):
                    total[p, present] += np.add.reduceat(vectors[order, p].astype(np.int64), starts)
        used = np.argwhere(count > 0)
        if len(used):
            yield _batch({"part": pa.array(used[:, 0]), "entry": pa.array(used[:, 1]), "n": pa.array(count[count > 0]),
                          "total": pa.array(total[count > 0].tolist(), pa.list_(pa.int64()))})

    totals = state.mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)])
    found = codebooks.copy()
    for row in totals.collect():  # one row per part and entry
        found[row.part, row.entry] = [int(row[f"s{i}"]) // row.n for i in range(width)]
    return found


def _errors(batches):
    """The squared distances of each vector's parts, summed."""
    for batch in batches:
        if batch.num_rows:
            width = len(batch.column("codes")[0].as_py())
            errors = _numbers(batch.column("distances"), np.int64, width).sum(axis=1)
            yield _batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                          "codes": batch.column("codes"), "error": pa.array(errors)})
