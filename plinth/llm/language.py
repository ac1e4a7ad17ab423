"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over characters. A text gets
the language whose model needs the fewest bits per character. How many bits texts
of a language usually need is learnt too, so that a text unlike any language can
be told apart.

The n-grams of all languages share one sorted array of hashes per order, with one
row of log probabilities per n-gram. One binary search per character thus scores
every language.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
#: Documents per language used for learning, on average.
SAMPLE = 1500
#: A text is rejected if it needs more bits a character than this share of known texts.
ACCEPTED = 0.999
#: Characters scored at a time.
_CHUNK = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if _letters.table is None:
        _letters.table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters.table


_letters.table = None


def characters(text: str | None) -> np.ndarray:
    """Code points of a lower-cased text; everything between letters becomes one space.

    Starts with a space. Empty if the text has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return codes[:0]
    codes = np.concatenate([[32], np.where(letter, codes, 32), [32]]).astype(np.uint32)
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For orders 1 to ``ORDER``, the hash of the n-gram that ends at each character."""
    out = [codes.astype(np.uint64) + np.uint64(1)]
    for _ in range(ORDER - 1):
        before = np.concatenate([np.zeros(1, np.uint64), out[-1][:-1]])
        out.append(before * _BASE + out[0])
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and which were found."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class Model:
    """Log probabilities by order; row = n-gram or context, column = language."""

    languages: list[str]
    grams: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoff: list[np.ndarray] = field(default_factory=list)
    unseen: np.ndarray = field(default_factory=lambda: np.zeros(0))
    most_bits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def character_logs(self, hashes: list[np.ndarray], order: int) -> np.ndarray:
        """Log probability of each character after those before it, for every language."""
        if order == 0:
            return np.tile(self.unseen, (len(hashes[0]), 1))
        at, found = _find(self.grams[order - 1], hashes[order - 1])
        out = self.logs[order - 1][at] if len(self.logs[order - 1]) else np.zeros((len(at), len(self.languages)), "f4")
        missing = np.flatnonzero(~found)
        if len(missing):
            lower = self.character_logs([h[missing] for h in hashes], order - 1)
            if order > 1:
                context = hashes[ORDER + order - 2][missing]
                place, known = _find(self.contexts[order - 1], context)
                lower = lower + np.where(known[:, None], self.backoff[order - 1][place], 0)
            out[missing] = lower
        return out

    def bits(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and the number of characters."""
        total, length = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        held, size = [], 0
        for row, text in enumerate(texts):
            codes = characters(text)
            length[row] = max(0, len(codes) - 1)
            if len(codes):
                held.append((row, codes))
                size += len(codes)
            if held and (size > _CHUNK or row == len(texts) - 1):
                self._add_logs(held, total)
                held, size = [], 0
        return -total / np.log(2) / np.maximum(length, 1)[:, None], length

    def _add_logs(self, held: list[tuple[int, np.ndarray]], total: np.ndarray) -> None:
        """Add the log probabilities of whole texts to their rows, a stretch at a time."""
        codes = np.concatenate([[32] * (ORDER - 1), *(c for _, c in held)]).astype(np.uint32)
        lengths = [len(c) for _, c in held]
        row = np.repeat([r for r, _ in held], lengths)
        scored = np.ones(len(row), bool)
        scored[np.cumsum([0, *lengths[:-1]])] = False  # the space before each text
        for start in range(0, len(row), _CHUNK):
            ends = _hashes(codes[start:start + _CHUNK + ORDER - 1])
            before = [np.concatenate([np.zeros(1, np.uint64), h[:-1]]) for h in ends[:-1]]
            use = np.flatnonzero(scored[start:start + _CHUNK])
            logs = self.character_logs([h[ORDER - 1:][use] for h in ends + before], ORDER)
            at = row[start:start + _CHUNK][use]
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(at, logs[:, k], len(total))


def _smooth(languages: list[str], language: np.ndarray, codes: np.ndarray, count: np.ndarray) -> Model:
    """Interpolated Kneser-Ney estimates from counted n-grams of the highest order."""
    model, n = Model(languages), len(languages)
    model.unseen = np.full(n, -np.log(len(np.unique(codes[:, -1])) + 1.0))
    levels = [(language, codes, count.astype(float))]
    for _ in range(ORDER - 1):  # lower orders count in how many contexts an n-gram is seen
        language, codes, _ = levels[-1]
        rows, seen = np.unique(np.column_stack([language, codes[:, 1:]]), axis=0, return_counts=True)
        levels.append((rows[:, 0], rows[:, 1:], seen.astype(float)))
    for order, (language, codes, count) in enumerate(reversed(levels), 1):
        key, context = np.zeros((2, len(codes)), np.uint64)
        for k in range(order):
            context, key = key, key * _BASE + codes[:, k].astype(np.uint64) + np.uint64(1)
        grams, row = np.unique(key, return_inverse=True)
        contexts, place = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), n))
        np.add.at(total, (place, language), count)
        np.add.at(kinds, (place, language), 1)
        spare = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        first = np.unique(row, return_index=True)[1]
        if order == 1:
            lower = np.tile(np.exp(model.unseen), (len(grams), 1))
        else:
            suffix = np.zeros(len(first), np.uint64)
            for k in range(1, order):
                suffix = suffix * _BASE + codes[first, k].astype(np.uint64) + np.uint64(1)
            lower = np.exp(model.logs[-1][_find(model.grams[-1], suffix)[0]].astype(float))
        probability = spare[place[first]] * lower
        np.add.at(probability, (row, language), (count - DISCOUNT) / total[place, language])
        model.grams.append(grams)
        model.logs.append(np.log(probability).astype("f4"))
        model.contexts.append(contexts)
        model.backoff.append(np.log(spare).astype("f4"))
        if order == 1:
            model.unseen = model.unseen + np.log(spare[0])
    return model


def learn(docs: DataFrame) -> Model:
    """Learn one model per value of ``lang`` from a bounded sample of ``docs``.

    About ``SAMPLE`` documents of each language are drawn by a hash of their ids.
    Spark counts their n-grams, none of which spans two texts; only the counts, whose
    number the sample bounds, reach the driver. Repeated rows count as often as they
    occur. A fifth of the sample sets the limits for rejection instead.
    """
    spark = docs.sparkSession
    known = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([])
    share = F.create_map(*[x for k in languages for x in (F.lit(k), F.lit(SAMPLE / sizes[k]))])
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.filter(draw < share[F.col("lang")])
    probe = F.pmod(F.xxhash64(F.lit("limit"), "doc_id"), F.lit(5)) == 0

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                parts = [np.concatenate([[32] * (ORDER - 1), characters(t)]).astype(np.int64) for t in texts]
                inside = np.concatenate([np.arange(len(p)) >= ORDER - 1 for p in parts])[ORDER - 1:]
                if not inside.any():
                    continue
                grams = np.lib.stride_tricks.sliding_window_view(np.concatenate(parts), ORDER)[inside]
                packed = np.column_stack([(grams[:, 0] << 42) | (grams[:, 1] << 21) | grams[:, 2], grams[:, 3]])
                order = np.lexsort(packed.T)
                new = np.flatnonzero(np.concatenate([[True], (np.diff(packed[order], axis=0) != 0).any(1)]))
                yield pd.DataFrame({"lang": name, "a": packed[order[new], 0], "b": packed[order[new], 1],
                                    "n": np.diff(np.append(new, len(grams)))})

    counts = (drawn.filter(~probe).select("lang", "text").mapInPandas(count, "lang string, a long, b long, n long")
              .groupBy("lang", "a", "b").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "a", "b"]))
    low = (1 << 21) - 1
    a, b = counts["a"].to_numpy(), counts["b"].to_numpy()
    codes = np.column_stack([a >> 42, (a >> 21) & low, a & low, b])
    language = np.searchsorted(languages, counts["lang"].astype(str)) if len(counts) else np.zeros(0, int)
    model = _smooth(languages, language, codes, counts["n"].to_numpy())

    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def own_bits(texts: pd.Series, names: pd.Series) -> pd.Series:
        bits, length = shared.value.bits(texts)
        own = bits[np.arange(len(texts)), np.searchsorted(shared.value.languages, names.astype(str))]
        return pd.Series(np.where(length > 0, own, np.nan))

    limits = dict(drawn.filter(probe).select("lang", own_bits("text", "lang").alias("bits")).filter(~F.isnan("bits"))
                  .groupBy("lang").agg(F.percentile("bits", F.lit(ACCEPTED))).collect())
    model.most_bits = np.array([limits.get(k, np.inf) for k in languages])
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, lang_pred, score, bits, rejected)`` for every row of ``docs``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is NULL
    or has no letter, or if no language was learned. ``score`` is the share of the
    language in the likelihoods of a stretch of the text. ``rejected`` marks texts
    that need more bits a character than known texts of that language. Of languages that
    need equally many bits, the first in order is taken. Repeated rows are all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits double, rejected boolean")
    def best(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        bits, length = model.bits(texts)
        if not model.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "bits": None, "rejected": True})
        chosen = bits.argmin(1)
        least = bits.min(1)
        odds = np.exp2(-(bits - least[:, None]) * np.minimum(length, 50)[:, None])
        some = length > 0
        return pd.DataFrame({
            "lang_pred": np.where(some, np.array(model.languages, object)[chosen], UNKNOWN),
            "score": np.where(some, 1 / odds.sum(1), 0.0),
            "bits": np.where(some, least, np.nan),
            "rejected": ~some | (least > model.most_bits[chosen]),
        })

    return docs.select("doc_id", best("text").alias("p")).select("doc_id", "p.*")
