"""Quality rules: boosted trees over statistics of each document.

Two fixed rules reject documents that are too short or repeat themselves.
What they keep is judged by trees learned from labelled documents. More
symbols, repeated lines or repeated words can only lower a document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import samples
from marketscope.llm import words as W
from marketscope.llm.boosting import BoostedTrees
from marketscope.llm.storage import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_digits", "n_capitals", "n_punctuation"]
#: Feature: (numerator, denominator, direction in which it may move the score).
FEATURES = {
    "words": ("n_words", None, 0),
    "word_length": ("word_chars", "n_words", 0),
    "symbols": ("n_symbols", "n_words", -1),
    "repeated_lines": ("n_dup_lines", "n_lines", -1),
    "repeated_words": ("n_repeat_words", "n_words", -1),
    "words_per_line": ("n_words", "n_lines", 0),
    "distinct_words": ("n_distinct_words", "n_words", 0),
    "digits": ("n_digits", "word_chars", 0),
    "capitals": ("n_capitals", "word_chars", 0),
    "punctuation": ("n_punctuation", "n_words", 0),
}


def _flags(test) -> np.ndarray:
    return np.array([bool(test(b)) for b in range(256)])


_SPACE = _flags(lambda b: b in b" \t\n\v\f\r")
_WORD_CHAR = _flags(lambda b: b & 0xC0 != 0x80) & ~_SPACE  # one per code point
_SYMBOL = _flags(lambda b: b in b"#*$%&|<>")
_DIGIT = _flags(lambda b: b in b"0123456789")
_CAPITAL = _flags(lambda b: 65 <= b <= 90)
_PUNCTUATION = _flags(lambda b: b in b".,;:!?")


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """Which keys stand at their first place."""
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    return first


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text; a null text is an empty one."""
    texts = W.filled(texts)
    words = W.split_words(texts)
    owner = words.owner

    starts = W.gram_starts(words.bounds, REPEAT_WINDOW)
    windows = W.gram_hashes(words.hashes(), REPEAT_WINDOW)[starts] ^ W.mix(owner[starts].astype(np.uint64))
    order = np.argsort(windows, kind="stable")
    same = np.zeros(len(windows) + 1, bool)
    same[1:-1] = windows[order][1:] == windows[order][:-1]
    repeated = starts[order[same[:-1] | same[1:]]]
    edges = np.zeros(len(words.codes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + REPEAT_WINDOW, -1)

    lines = pc.split_pattern(texts, "\n")
    line_bounds = lines.offsets.to_numpy().astype(np.int64)
    lines = lines.flatten()
    filled_lines = W.byte_sums(lines, _WORD_CHAR) > 0
    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    line_owner = np.repeat(np.arange(len(texts)), np.diff(line_bounds))
    seen_before = ~_first_seen(line_owner * (len(lines) + 1) + line_codes)

    distinct = _first_seen(owner * (len(words.vocabulary) + 1) + words.codes)
    return {
        "n_words": words.counts,
        "word_chars": W.byte_sums(texts, _WORD_CHAR),
        "n_symbols": W.byte_sums(texts, _SYMBOL),
        "n_dup_lines": _per_text(seen_before & filled_lines, line_bounds),
        "n_repeat_words": _per_text(np.cumsum(edges[:-1]) > 0, words.bounds),
        "n_lines": _per_text(filled_lines, line_bounds),
        "n_distinct_words": _per_text(distinct, words.bounds),
        "n_digits": W.byte_sums(texts, _DIGIT),
        "n_capitals": W.byte_sums(texts, _CAPITAL),
        "n_punctuation": W.byte_sums(texts, _PUNCTUATION),
    }


def document_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the COUNTS of every document."""
    def count(batches):
        for chunk in W.chunks(batches):
            counts = text_counts(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *(pa.array(counts[c]) for c in COUNTS)],
                                             names=["doc_id", *COUNTS])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS))


def feature_rows(counts) -> np.ndarray:
    """The FEATURES of each row of counts (a mapping of columns)."""
    columns = {c: np.asarray(counts[c], float) for c in COUNTS}
    return np.stack([columns[top] / (np.maximum(columns[bottom], 1) if bottom else 1)
                     for top, bottom, _ in FEATURES.values()], axis=1).reshape(-1, len(FEATURES))


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, min_score: float = 0.5,
                  doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Counts and verdict of every document.

    The trees learn from at most ``sample_rows`` labelled documents that pass
    the fixed rules, picked by a hash. Returns ``doc_id``, the
    COUNTS, ``base_failed`` (fixed rules), ``score`` (chance of good quality)
    and ``kept``. Null and empty texts fail the fixed rules. Without labels, or
    with one class only, the fixed rules alone decide.
    """
    counts = stored(document_counts(docs, doc_id, text).withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")),
        "document-counts")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(label).alias("label"))
    sample = (samples.sample_rows(counts.where("not base_failed").join(known, "doc_id"), sample_rows)
              .orderBy(F.xxhash64("doc_id"), "doc_id").toPandas())
    model = BoostedTrees([direction for *_, direction in FEATURES.values()])
    model.fit(feature_rows(sample), sample["label"].to_numpy(float))
    decides = sample["label"].nunique() == 2

    def score(batches):
        for batch in batches:
            scores = model.predict(feature_rows({c: batch.column(c).to_numpy() for c in COUNTS}))
            failed = batch.column("base_failed").to_numpy(zero_copy_only=False)
            kept = ~failed & ((scores >= min_score) | (not decides))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(kept)],
                                             names=[*batch.schema.names, "score", "kept"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    return counts.mapInArrow(score, f"{schema}, score double, kept boolean")
