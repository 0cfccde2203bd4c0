"""Toxicity of documents by subword vectors and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams and, at double
weight, of its first letters, so a misspelled insult or one with another ending still
lies near the known one. Vectors are averaged over
short windows of a text and a softmax over two classes judges each window; a
document is as toxic as its worst window, however long it is. Vectors and
softmax are trained together: a toxic document teaches by the window that
looks worst so far, a clean one by its own worst window and random ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscope.llm import words as W
from marketscope.llm.samples import sample_rows

BUCKETS = 1 << 18
#: Bytes of n-grams anywhere in a word and of those at its start, the border before it included.
GRAM_SIZES, START_SIZES, START_WEIGHT = range(5, 6), range(5, 9), 2
#: So many documents of average toxicity are imagined to hold each n-gram, which keeps rare ones from counting much.
PRIOR_DOCUMENTS = 25
WINDOW = 8
DIMENSIONS = 8
CLEAN_WEIGHT = 8


class SubwordClassifier:
    """Softmax over averaged subword vectors, for labels 0 and 1."""

    def __init__(self, seed: int = 11, epochs: int = 6, rate: float = 1.0):
        self.random = np.random.default_rng(seed)
        self.epochs, self.rate = epochs, rate
        self.vectors = self.random.normal(0, 0.01, (BUCKETS, DIMENSIONS))
        # One word among WINDOW others then moves the logit by its own log odds.
        towards = self.random.normal(0, 1, DIMENSIONS)
        towards *= WINDOW / 2 / np.linalg.norm(towards)
        self.weights = np.stack([-towards, towards], axis=1)
        self.bias = np.zeros(2)
        self._finish()

    def _finish(self):
        """One logit per n-gram: averaging and softmax weights are both linear."""
        self.gram_logits = self.vectors @ (self.weights[:, 1] - self.weights[:, 0])
        self.offset = float(self.bias[1] - self.bias[0])

    @staticmethod
    def word_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The n-gram buckets of each word and the word they belong to."""
        grams, owner = W.subwords(vocabulary, GRAM_SIZES)
        starts, word = W.word_starts(vocabulary, START_SIZES)
        grams = np.concatenate([grams, *[starts] * START_WEIGHT])
        return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, *[word] * START_WEIGHT])

    def windows(self, words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of overlapping windows that cover every word."""
        step = WINDOW // 2
        counts = np.maximum(-(-(words.counts - step) // step), 1) * (words.counts > 0)
        text = np.repeat(np.arange(len(counts)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = words.bounds[text] + number * step
        return starts, np.minimum(starts + WINDOW, words.bounds[text + 1]), text

    def window_logits(self, words: W.Words, grams: np.ndarray, owner: np.ndarray,
                      starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(words.vocabulary)
        logits = np.bincount(owner, self.gram_logits[grams], size) / np.maximum(np.bincount(owner, minlength=size), 1)
        sums = np.concatenate([[0], np.cumsum(logits[words.codes])])
        return (sums[ends] - sums[starts]) / np.maximum(ends - starts, 1) + self.offset

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text; texts without words get the lowest, 0."""
        words = W.normal_words(texts)
        starts, ends, text = self.windows(words)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, self.window_logits(words, *self.word_grams(words.vocabulary), starts, ends))
        return np.where(worst > -np.inf, 1 / (1 + np.exp(-np.clip(worst, -700, 700))), 0)

    def fit(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        """Train on four fifths of the texts and place the border between the classes by the rest.

        Rare n-grams make a text that was trained on look clearer than a new one."""
        rest = np.arange(len(labels)) % 5 == 4
        if min((labels[part] == value).sum() for part in (rest, ~rest) for value in (0, 1)) < 3:
            return self._train(texts, labels)
        self._train(texts.filter(pa.array(~rest)), labels[~rest])
        chance = np.clip(self.predict(texts.filter(pa.array(rest))), 1e-12, 1 - 1e-12)
        self._centre(np.log(chance / (1 - chance)), labels[rest])
        self._finish()
        return self

    def _train(self, texts: pa.Array, labels: np.ndarray) -> SubwordClassifier:
        if len(np.unique(labels)) < 2:
            self.bias = np.array([0.0, 20.0 if len(labels) and labels[0] else -20.0])
            self.vectors[:] = 0
            self._finish()
            return self
        words = W.normal_words(texts)
        starts, ends, text = self.windows(words)
        grams, owner = self.word_grams(words.vocabulary)
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
        gram_bounds = np.searchsorted(owner, np.arange(len(words.vocabulary) + 1))
        self._start_from_odds(words, grams, gram_bounds, labels)
        squares = np.full(BUCKETS, 1e-2)
        for epoch in range(self.epochs):
            self._finish()
            logits = self.window_logits(words, grams, owner, starts, ends)
            ranked = np.lexsort((-logits, text))
            worst = ranked[np.unique(text[ranked], return_index=True)[1]]
            if not epoch:
                self._centre(logits[worst], labels[text[worst]])
            others = self.random.choice(np.flatnonzero(labels[text] == 0), len(worst))
            for batch in np.array_split(self.random.permutation(np.concatenate([worst, others])), max(1, len(worst) // 128)):
                self._step(batch, starts, ends, words, grams, gram_bounds, labels[text[batch]], squares)
        self._finish()
        return self

    def _centre(self, worst: np.ndarray, labels: np.ndarray):
        """Move the bias to where the two classes' worst windows part best.

        Clean documents are far more common than in the sample, so a clean one
        above the border counts as several errors, and the border lies nearer to
        the toxic ones."""
        order = np.argsort(worst)
        wrong = np.cumsum(labels[order] == 1) + CLEAN_WEIGHT * ((labels == 0).sum() - np.cumsum(labels[order] == 0))
        cut = int(wrong.argmin())
        below, above = worst[order[cut]], worst[order[min(cut + 1, len(order) - 1)]]
        middle = below + 0.75 * (above - below)
        self.bias += [middle / 2, -middle / 2]

    def _start_from_odds(self, words, grams, gram_bounds, labels):
        """Point each n-gram's vector along its log odds of standing in a toxic text."""
        pairs = np.unique(words.owner * (len(words.vocabulary) + 1) + words.codes)
        text, code = np.divmod(pairs, len(words.vocabulary) + 1)
        counts = np.zeros((2, BUCKETS))
        for start in range(0, len(labels), 100):  # few texts at once, as each one's n-grams are told apart
            part = slice(*np.searchsorted(text, [start, start + 100]))
            sizes = np.diff(gram_bounds)[code[part]]
            first = np.repeat(gram_bounds[code[part]] - (np.cumsum(sizes) - sizes), sizes)
            seen = np.unique(np.repeat(text[part], sizes) * BUCKETS + grams[first + np.arange(sizes.sum())])
            toxic = labels[seen // BUCKETS] == 1
            counts += [np.bincount(seen[side] % BUCKETS, minlength=BUCKETS) for side in (toxic, ~toxic)]
        shares = [c / n + PRIOR_DOCUMENTS / len(labels) for c, n in zip(counts, ((labels == 1).sum(), (labels == 0).sum()))]
        direction = self.weights[:, 1] - self.weights[:, 0]
        self.vectors += np.outer(np.log(shares[0] / shares[1]), direction / (direction @ direction))

    def _step(self, batch, starts, ends, words, grams, gram_bounds, labels, squares):
        """One gradient step on softmax and vectors for a batch of windows."""
        n_words = ends[batch] - starts[batch]
        row = np.repeat(np.arange(len(batch)), n_words)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
        code = words.codes[starts[batch][row] + place]
        sizes = np.diff(gram_bounds)[code]
        first = np.repeat(gram_bounds[code] - (np.cumsum(sizes) - sizes), sizes)
        gram = grams[first + np.arange(sizes.sum())]
        row_of, share = np.repeat(row, sizes), np.repeat(1 / (np.maximum(sizes, 1) * n_words[row]), sizes)
        mean = np.stack([np.bincount(row_of, self.vectors[gram, d] * share, len(batch)) for d in range(DIMENSIONS)], 1)
        logits = mean @ self.weights + self.bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        error = chance / chance.sum(1, keepdims=True)
        error[np.arange(len(batch)), labels.astype(int)] -= 1
        pull = error @ self.weights.T
        used, slot = np.unique(gram, return_inverse=True)
        change = np.stack([np.bincount(slot, pull[row_of, d] * share, len(used)) for d in range(DIMENSIONS)], 1)
        squares[used] += (change ** 2).sum(1)
        self.vectors[used] -= self.rate * change / np.sqrt(squares[used])[:, None]
        self.weights -= self.rate * mean.T @ error / len(batch)
        self.bias -= self.rate * error.mean(0)


def score_toxicity(docs: DataFrame, labelled: DataFrame, n_rows: int = 4000, sample_chars: int = 20_000,
                   doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every document.

    ``labelled`` holds the texts and labels to learn from. The model is fitted on
    at most ``n_rows`` of them, half of each class where there are so many,
    picked by a hash among texts of up to ``sample_chars`` characters.
    Every text is scored as a whole. Null and empty texts score 0. Without any
    labelled text all scores are near 0; with one label only, near that label.
    """
    known = (labelled.where(F.col(label).isin(0, 1) & F.col(text).isNotNull() & (F.length(text) <= sample_chars))
             .select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(label).cast("double").alias("label")))
    sample = sample_rows(known, n_rows // 2, ("label",), ("doc_id",)).orderBy(F.desc("label"), "doc_id", "text").toArrow()
    model = SubwordClassifier().fit(pa.array(sample.column("text").to_pylist(), pa.string()), sample.column("label").to_numpy())
    model.vectors = None  # scoring needs the n-grams' logits only

    def score(batches):
        for chunk in W.chunks(batches):
            scores = model.predict(chunk.column("text"))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {id_type}, score double, predicted int")
