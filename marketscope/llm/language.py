"""Language of documents by bit-sliced Bloom filters of character n-grams.

One filter holds all languages: each slot is a bit mask with one bit per
language, and an n-gram's languages are the bits set in all of its slots. The
languages' hits are counted over a whole text, corrected for the false
positives that each language's fill causes, and the highest count wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscope.llm import words as W
from marketscope.llm.samples import sample_rows

GRAM_SIZES = range(2, 5)
SLOT_BITS = 22
PROBES = 3
SHIFTS = [k * (64 - SLOT_BITS) // (PROBES - 1) for k in range(PROBES)]
UNDETERMINED = "und"


class LanguageFilter:
    """Up to 64 languages in one Bloom filter, built from its filled slots and their bit masks."""

    def __init__(self, languages: list[str], slots: np.ndarray, masks: np.ndarray):
        self.languages = languages
        self.masks = np.zeros(1 << SLOT_BITS, np.uint64)
        self.masks[slots] = masks.view(np.uint64)
        filled = np.array([((masks >> i) & 1).sum() for i in range(len(languages))])
        self.false_positives = (filled / len(self.masks)) ** PROBES

    @staticmethod
    def places(grams: np.ndarray) -> list[np.ndarray]:
        """An n-gram's slots: overlapping parts of its hash."""
        return [((grams >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for shift in SHIFTS]

    def languages_of(self, grams: np.ndarray) -> np.ndarray:
        """Bit mask of the languages that hold each n-gram."""
        found = np.full(len(grams), np.uint64(2 ** 64 - 1))
        for place in self.places(grams):
            found &= self.masks[place]
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its share of the text's n-grams."""
        words = W.normal_words(texts)
        grams, owner = W.subwords(words.vocabulary, GRAM_SIZES)
        masks, size = self.languages_of(grams), len(words.vocabulary)

        def per_text(per_word: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(per_word[words.codes])])
            return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

        total = per_text(np.bincount(owner, minlength=size))
        hits = np.zeros((max(1, len(self.languages)), len(texts)))
        for i, wrong in enumerate(self.false_positives):
            found = per_text(np.bincount(owner, (masks >> np.uint64(i)) & np.uint64(1), size))
            hits[i] = np.clip((found - wrong * total) / max(1 - wrong, 1e-9), 0, None)
        best = hits.argmax(axis=0)
        letters = pc.match_substring_regex(W.filled(texts), r"\p{L}").to_numpy(zero_copy_only=False)
        known = letters if self.languages else np.zeros(len(texts), bool)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(hits.max(axis=0) / np.maximum(total, 1), 0, 1), 0)


def count_grams(batches):
    """(language, n-gram, count) over the words of each slice of texts."""
    for chunk in W.chunks(batches):
        languages = chunk.column("lang").dictionary_encode()
        words = W.normal_words(chunk.column("text"))
        grams, owner = W.subwords(words.vocabulary, GRAM_SIZES)
        code = languages.indices.to_numpy()[words.owner]
        distinct, slot = np.unique(grams, return_inverse=True)
        for number, language in enumerate(languages.dictionary.to_pylist()):
            uses = np.bincount(words.codes[code == number], minlength=len(words.vocabulary))
            counts = np.bincount(slot, uses[owner], len(distinct)).astype(np.int64)
            used = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * int(used.sum()), pa.string()), W.as_long(distinct[used]), pa.array(counts[used])],
                names=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, docs_per_language: int = 1000, min_ratio: float = 0.25,
                  doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageFilter:
    """Learn each language's n-grams from up to ``docs_per_language`` labelled texts.

    A language holds every n-gram of its texts, except those that another
    language uses more than 1 / ``min_ratio`` times as often. Spark fills the
    slots, so the caller receives at most one mask per slot.
    """
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    languages = sorted(r[0] for r in known.where("lang is not null").select("lang").distinct().collect())
    if not languages:
        return LanguageFilter([], np.empty(0, np.int64), np.empty(0, np.int64))
    if len(languages) > 64:
        raise ValueError("at most 64 languages fit into one filter")
    texts = sample_rows(known, docs_per_language, ("lang",)).select("text", "lang").repartition(len(languages) * 4)
    counts = texts.mapInArrow(count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    held = (counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .where(F.col("rate") >= min_ratio * F.col("highest")))
    number = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    slots = F.array(*[F.shiftrightunsigned("gram", shift).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for shift in SHIFTS])
    filled = (held.select(F.explode(slots).alias("slot"), number.alias("number"))
              .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, number))").alias("mask")).toArrow())
    return LanguageFilter(languages, filled.column("slot").to_numpy(), filled.column("mask").to_numpy())


def identify_languages(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       lang: str = "lang") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Learns from the texts and languages in ``labelled``. Null texts and texts
    without a letter are ``und`` with score 0, as is everything when nothing is
    labelled. On a tie the language first in the alphabet wins. More than 64
    labelled languages are refused.
    """
    known = fit_languages(labelled, doc_id=doc_id, text=text, lang=lang)

    def predict(batches):
        for chunk in W.chunks(batches):
            names, scores = known.predict(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(predict, f"doc_id {id_type}, lang_pred string, score double")
