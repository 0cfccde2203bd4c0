"""License notices in documents, found by an exact set-similarity join.

Texts are cut into overlapping blocks, each twice as long as the notice it is
compared with, so that a full notice always lies within one block. A notice's
words are ordered by their frequency over the whole corpus, rarest first. A
block that contains the required share of a notice must hold one of its first,
rarest words (prefix filter), enough words in all (length filter) and enough
places with words that follow the rare one in the notice (positional filter);
only then are the sets compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W

#: Labels by the phrase that states the license outright.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

MAX_NOTICES = 2000

#: Usual wordings of license notices.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
               "with the License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
]

_separators = np.arange(256, dtype=np.uint8)
_separators[[b for b in range(128) if not chr(b).isalnum()]] = 32


def license_words(texts: pa.Array) -> W.Words:
    """Words of letters and digits with A-Z in lower case."""
    return W.split_words(W.replace_bytes(pc.ascii_lower(W.filled(texts)), _separators))


def notice_sets(notices: list[tuple[str, str]]) -> list[tuple[str, int, list[str]]]:
    """(label, length in words, distinct words) of each notice."""
    found = []
    for label, text in notices:
        words = license_words(pa.array([text]))
        found.append((label, len(words.codes), words.vocabulary.to_pylist()))
    return found


def word_frequencies(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """How often each word of a short list occurs in all documents."""
    wanted = pa.array(vocabulary, pa.string())

    def count(batches):
        total = np.zeros(len(vocabulary), np.int64)
        for chunk in W.chunks(batches):
            words = license_words(chunk.column("text"))
            place = pc.index_in(words.vocabulary, wanted)
            known = place.is_valid().to_numpy(zero_copy_only=False)
            uses = np.bincount(words.codes, minlength=len(known))
            total[place.drop_null().to_numpy()] += uses[known]
        yield pa.RecordBatch.from_arrays([wanted, pa.array(total)], names=["word", "n"])

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return {word: n or 0 for word, n in counts.groupBy("word").agg(F.sum("n")).collect()}


class NoticeScanner:
    """Finds phrases and notices in slices of texts."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]], frequencies: dict[str, int],
                 threshold: float):
        self.phrases = [(phrase.split(), label) for phrase, label in phrases.items()]
        self.notices = [(label, length, sorted(words, key=lambda w: (frequencies.get(w, 0), w)))
                        for label, length, words in notice_sets(notices)]
        self.threshold = threshold

    def phrase_places(self, words: W.Words) -> list[tuple[str, np.ndarray]]:
        """Word positions where each phrase stands within one text."""
        codes = {word: i for i, word in enumerate(
            words.vocabulary.filter(pc.is_in(words.vocabulary, pa.array(
                sorted({w for phrase, _ in self.phrases for w in phrase}), pa.string())))
            .to_pylist())}
        numbers = pc.index_in(pa.array(list(codes), pa.string()), words.vocabulary).to_pylist()
        codes = dict(zip(codes, numbers))
        found = []
        for phrase, label in self.phrases:
            if all(word in codes for word in phrase):
                places = np.flatnonzero(words.codes == codes[phrase[0]])
                text = np.searchsorted(words.bounds, places, "right")
                places = places[places + len(phrase) <= words.bounds[text]]
                for k, word in enumerate(phrase[1:], 1):
                    places = places[words.codes[places + k] == codes[word]]
                found.append((label, places))
        return found

    def notice_texts(self, words: W.Words) -> list[tuple[str, int, float]]:
        """(label, text, share of the notice) of every block that holds enough of a notice."""
        found = []
        for label, length, ordered in self.notices:
            need = int(np.ceil(self.threshold * len(ordered) - 1e-9))
            codes = pc.index_in(pa.array(ordered, pa.string()), words.vocabulary).to_pylist()
            prefix = [c for c in codes[:len(ordered) - need + 1] if c is not None]
            if not prefix or sum(c is not None for c in codes) < need:
                continue
            rank = np.full(len(words.vocabulary), -1)
            for place, code in enumerate(codes):
                if code is not None:
                    rank[code] = place
            uses = np.zeros(len(words.vocabulary), bool)
            uses[prefix] = True
            places = np.flatnonzero(uses[words.codes])
            text = np.searchsorted(words.bounds, places, "right") - 1
            number = (places - words.bounds[text]) // length
            # Blocks overlap by half, so a word lies in the block that starts in its own part and in the one before.
            blocks = np.unique(np.stack([np.tile(text, 2), np.concatenate([np.maximum(number - 1, 0), number])], 1), axis=0)
            text, starts = blocks[:, 0], words.bounds[blocks[:, 0]] + blocks[:, 1] * length
            ends = np.minimum(starts + 2 * length, words.bounds[text + 1])
            # A block's rarest word of the notice comes first, so all its other places hold words that follow it.
            following = np.concatenate([[0], np.cumsum(rank[words.codes] >= 0)])
            enough = (ends - starts >= need) & (following[ends] - following[starts] >= need)
            for t, start, end in zip(text[enough].tolist(), starts[enough].tolist(), ends[enough].tolist()):
                held = np.unique(rank[words.codes[start:end]])
                held = held[held >= 0]
                if len(held) >= need:
                    found.append((label, t, len(held) / len(ordered)))
        return found

    def scan(self, batches):
        for chunk in W.chunks(batches):
            words = license_words(chunk.column("text"))
            n = chunk.num_rows
            n_base = np.zeros(n, np.int64)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            base, every, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
            for label, places in self.phrase_places(words):
                text = np.searchsorted(words.bounds, places, "right") - 1
                np.add.at(n_base, text, 1)
                np.minimum.at(first, text, places - words.bounds[text])
                np.maximum.at(last, text, places - words.bounds[text])
                for t in np.unique(text).tolist():
                    base[t].add(label)
                    every[t].add(label)
                    score[t] = 1.0
            for label, t, share in self.notice_texts(words):
                every[t].add(label)
                score[t] = max(score[t], share)
            none = pa.array(n_base == 0)
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id"), pa.array(words.counts), pa.array(n_base),
                pc.if_else(none, pa.scalar(None, pa.int64()), pa.array(first)),
                pc.if_else(none, pa.scalar(None, pa.int64()), pa.array(last)),
                pa.array([",".join(sorted(x)) for x in base], pa.string()),
                pa.array([",".join(sorted(x)) for x in every], pa.string()), pa.array(score)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def notices_from(table: DataFrame) -> list[tuple[str, str]]:
    """Notices from a table of ``label`` and ``text``, such as full license texts.

    Every task compares its texts with all of them, so more than MAX_NOTICES are
    refused. Rows without a label or a word are left out, repeated ones count once.
    """
    rows = table.select("label", "text").dropna().distinct().orderBy("label", "text").limit(MAX_NOTICES + 1).collect()
    if len(rows) > MAX_NOTICES:
        raise ValueError(f"more than {MAX_NOTICES} license notices")
    return [(r.label, r.text) for r in rows if len(license_words(pa.array([r.text])).codes)]


def scan_licenses(docs: DataFrame, threshold: float = 0.9, phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses that each document names or quotes (``notices_from`` reads notices from a table).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of a phrase), ``first_word``
    and ``last_word`` (the first and last such place, null without one),
    ``base_labels`` (licenses named by a phrase), ``labels`` (those and the ones
    whose notice stands in a block to at least ``threshold``) and ``score`` (1 with
    a phrase, else the largest share of a notice found, else 0). Null and empty
    texts have no words and no labels.
    """
    vocabulary = sorted({word for _, _, words in notice_sets(notices) for word in words})
    scanner = NoticeScanner(phrases, notices, word_frequencies(docs, vocabulary, text), threshold)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scanner.scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, "
                                          "last_word long, base_labels string, labels string, score double")
