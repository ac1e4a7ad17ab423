"""Toxicity: a linear-chain conditional random field that tags toxic words.

A text is a chain of words that are toxic or not. A word's own form and the tags
around it decide how likely it is toxic (forward-backward marginals). The marginals
give the document's score and the places of toxic spans.

Labels are known for documents only. Word forms that are far more common in toxic
documents than in clean ones label the words that the field learns from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.llm import wordarrays

#: Labelled documents of each class used at most for learning.
SAMPLE = 1500
#: Lengths in bytes of the word starts that are features beside the whole word.
STARTS = (4, 5, 6)
#: Least log odds of a word form to label its words in toxic documents.
LOG_ODDS = 4.0
#: Toxic documents that must have the form: at least so many, and this share of them.
SUPPORT, SUPPORT_SHARE = 3, 0.015
#: Lines used for the gradient steps at most: with a labelled word, and without.
TOXIC_LINES, CLEAN_LINES = 2000, 8000
#: Words of those lines that must have a form before it gets a weight.
SEEN = 5
STEPS, RATE, SHRINK = 60, 0.3, 1e-4
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _forms(b: wordarrays.Block) -> np.ndarray:
    """Hashes of each word's lower-cased form and starts: one row per word."""
    b.data = _LOWER[b.data]
    digest = b.hasher()
    size = b.word_end - b.word_start
    return np.column_stack([digest(b.word_start, b.word_end)] + [
        np.where(size >= n, digest(b.word_start, np.minimum(b.word_end, b.word_start + n)), 0) + np.uint64(n)
        for n in STARTS])


def _scan(p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``r[t] = (p r[t-1] + q) / (u r[t-1] + v)`` along a whole array, from 0.

    The array is cut into pieces that advance together: first to combine each
    piece's steps into one, then, from the values at their starts, to fill them.
    """
    n = len(p)
    width = max(1, int(np.sqrt(n)))
    pieces = -(-n // width)
    pad = pieces * width - n
    p, q, u, v = (np.ascontiguousarray(np.append(x, np.full(pad, e)).reshape(pieces, width).T)
                  for x, e in ((p, 1.0), (q, 0.0), (u, 0.0), (v, 1.0)))
    a, b, c, d = np.ones(pieces), np.zeros(pieces), np.zeros(pieces), np.ones(pieces)
    for t in range(width):
        a, b, c, d = p[t] * a + q[t] * c, p[t] * b + q[t] * d, u[t] * a + v[t] * c, u[t] * b + v[t] * d
        whole = a + b + c + d
        a, b, c, d = a / whole, b / whole, c / whole, d / whole
    r, start = np.zeros(pieces), 0.0
    for k, (pa, pb, pc, pd_) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        r[k] = start
        start = (pa * start + pb) / (pc * start + pd_)
    out = np.empty((width, pieces))
    for t in range(width):
        r = (p[t] * r + q[t]) / (u[t] * r + v[t])
        out[t] = r
    return out.T.ravel()[:n]


@dataclass
class Field:
    """Weights of known word forms (sorted hashes), and of the steps between tags.

    ``steps`` holds the log weights of clean-toxic, toxic-clean and toxic-toxic.
    """

    forms: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def emission(self, forms: np.ndarray) -> np.ndarray:
        if not len(self.forms):
            return np.full(len(forms), self.bias)
        at = np.minimum(np.searchsorted(self.forms, forms), len(self.forms) - 1)
        return self.bias + np.where(self.forms[at] == forms, self.weights[at], 0.0).sum(1)

    def chain(self, emission: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward odds of the toxic tag, and the words' weights.

        ``first`` marks the first word of each chain.
        """
        w = np.exp(np.clip(emission, -30, 30))
        enter, leave, stay = np.exp(self.steps)
        go_on = np.where(first, 0.0, 1.0)
        forward = _scan(stay * w * go_on, enter * w, leave * go_on, np.ones(len(w)))
        after = np.append(w[1:], 1.0)
        last = np.append(first[1:], True)
        go_on = np.where(last, 0.0, 1.0)
        backward = _scan(*(x[::-1] for x in (stay * after * go_on, np.where(last, 1.0, leave),
                                             enter * after * go_on, np.ones(len(w)))))[::-1]
        return forward, backward, w

    def marginals(self, emission: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic."""
        if not len(emission):
            return np.zeros(0)
        forward, backward, _ = self.chain(emission, first)
        odds = forward * backward
        return odds / (1 + odds)

    def score(self, b: wordarrays.Block) -> tuple[np.ndarray, np.ndarray]:
        """Evidence of each text (log odds that any word is toxic) and the words' marginals."""
        first = np.diff(b.word_text, prepend=-1) != 0
        p = self.marginals(self.emission(_forms(b)), first)
        none = np.bincount(b.word_text, np.log1p(-np.minimum(p, 1 - 1e-9)), b.n_texts)
        return np.log(np.maximum(-np.expm1(none), 1e-9)) - none, p

    def calibrated(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -30, 30)))


def _label_words(forms: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic texts that have a form typical of toxic texts."""
    hot = np.zeros(len(forms), bool)
    scale = np.log((~toxic).sum() + 1.0) - np.log(toxic.sum() + 1.0)
    for column in forms.T:
        key, at = np.unique(column, return_inverse=True)
        pairs = np.unique(at * np.int64(len(toxic)) + text)
        form, bad = pairs // len(toxic), toxic[pairs % len(toxic)]
        n_bad, n_good = np.bincount(form[bad], minlength=len(key)), np.bincount(form[~bad], minlength=len(key))
        typical = (np.log(n_bad + 0.5) - np.log(n_good + 0.5) + scale >= LOG_ODDS) & (n_bad >= max(SUPPORT, SUPPORT_SHARE * toxic.sum()))
        hot |= typical[at]
    return hot & toxic[text]


def train(texts: list[str], toxic: np.ndarray) -> Field:
    """Fit the field by gradient steps on the lines with labelled words and some clean ones."""
    field = Field(np.zeros(0, np.uint64), np.zeros(0), -3.0, np.array([-2.0, 0.0, 0.0]))
    if not len(texts) or toxic.all() or not toxic.any():
        return field
    parts = list(wordarrays.blocks(pd.Series(texts), wordarrays.PUNCTUATION))
    start = np.cumsum([0] + [b.n_texts for b in parts])
    text = np.concatenate([b.word_text + s for b, s in zip(parts, start)])
    lines = [np.searchsorted(np.flatnonzero(b.data == 10), b.word_start) for b in parts]
    above = np.cumsum([0] + [int(x[-1]) + 1 if len(x) else 0 for x in lines])
    line = np.concatenate([x + n for x, n in zip(lines, above)])
    forms = np.concatenate([_forms(b) for b in parts])
    tag = _label_words(forms, text, toxic)

    shuffled = np.random.default_rng(5).permutation
    with_tag = np.unique(line[tag])
    chosen = np.isin(line, np.concatenate([shuffled(with_tag)[:TOXIC_LINES],
                                           shuffled(np.setdiff1d(line, with_tag))[:CLEAN_LINES]]))
    x, y = forms[chosen], tag[chosen].astype(float)
    first = np.diff(line[chosen], prepend=-1) != 0
    known, at, times = np.unique(x, return_inverse=True, return_counts=True)
    at, common = at.reshape(x.shape), (times >= SEEN).astype(float)

    theta = np.concatenate([np.zeros(len(known)), [field.bias], field.steps])
    size = np.zeros_like(theta)
    inner, before = ~first, np.append(0.0, y[:-1])
    seen = np.array([(inner * (1 - before) * y).sum(), (inner * before * (1 - y)).sum(), (inner * before * y).sum()])
    for _ in range(STEPS):
        weights, bias, steps = theta[:-4], theta[-4], theta[-3:]
        now = Field(known, weights, bias, steps)
        forward, backward, w = now.chain(bias + weights[at].sum(1), first)
        p = forward * backward / (1 + forward * backward)
        r = np.append(0.0, forward[:-1])
        enter, leave, stay = np.exp(steps)
        pair = np.column_stack([enter * w * backward, r * leave, r * stay * w * backward])
        expected = (pair / (1 + pair.sum(1))[:, None])[inner].sum(0)
        miss = y - p
        slope = np.concatenate([common * np.bincount(at.ravel(), np.repeat(miss, x.shape[1]), len(known)),
                                [miss.sum()], seen - expected]) - SHRINK * len(y) / len(known) * theta
        size += slope ** 2
        theta = theta + RATE * slope / np.sqrt(size + 1e-8)
    used = np.abs(theta[:-4]) > 1e-3
    field = Field(known[used], theta[:-4][used], float(theta[-4]), theta[-3:])

    evidence = np.concatenate([field.score(b)[0] for b in parts])
    for _ in range(200):  # logistic calibration of the evidence
        miss = toxic - field.calibrated(evidence)
        field.slope = max(0.05, field.slope + 0.05 * float((miss * evidence).mean()))
        field.shift += 0.5 * float(miss.mean())
    return field


def learn(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit the field on at most ``SAMPLE`` toxic and as many clean documents.

    ``labels`` gives ``toxic`` (1 or 0, NULL ignored) by ``doc_id``. The documents
    with the lowest hashes of their ids are taken.
    """
    place = F.xxhash64(F.lit("toxicity"), "doc_id")
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.filter(F.col("toxic") == k).orderBy(place, "doc_id").limit(SAMPLE) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .toPandas().sort_values("doc_id"))
    return train(list(rows["text"]), rows["toxic"].to_numpy() == 1)


def tag(docs: DataFrame, field: Field, least: float = 0.5) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of ``docs``.

    ``score`` is the calibrated probability (0 to 1) that the text is toxic.
    ``spans`` lists the byte ranges ``start``, ``end`` of the UTF-8 text whose words
    are toxic with probability ``least`` or more; neighbouring words are joined.
    NULL and empty texts have no spans and the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    @F.pandas_udf("score double, spans array<struct<start: long, end: long>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for b in wordarrays.blocks(texts, wordarrays.PUNCTUATION):
            evidence, p = shared.value.score(b)
            found: list[list] = [[] for _ in range(b.n_texts)]
            hot, after = np.flatnonzero(p >= least), -2
            for k in hot.tolist():
                own, at = found[b.word_text[k]], b.text_start[b.word_text[k]]
                if own and after == k:
                    own[-1]["end"] = int(b.word_end[k] - at)
                else:
                    own.append({"start": int(b.word_start[k] - at), "end": int(b.word_end[k] - at)})
                after = k + 1
            scores.append(shared.value.calibrated(evidence))
            spans.extend(found)
        return pd.DataFrame({"score": np.concatenate([np.zeros(0), *scores]), "spans": pd.Series(spans, dtype=object)})

    return docs.select("doc_id", of("text").alias("t")).select("doc_id", "t.*")
