"""Quality rules: plain rule statistics, and isolation forests over them.

A forest isolates rows by random splits; a document whose statistics are odd
is isolated after few of them. How odd is too odd is learnt from labelled
documents, so that good ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm import wordarrays
from plinth.llm.common import for_long_texts, saved

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Trees of a forest, and splits from their root to a leaf.
TREES, DEPTH = 60, 8
#: Scores are told apart to this step when a threshold is set.
STEP = 1e-4
#: Rejecting a good document weighs as much as keeping this many bad ones.
GOOD_WEIGHT = 20

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(twice, keys), max(0, len(twice) - 1))
    return twice[at] == keys if len(twice) else np.zeros(len(keys), bool)


def _statistics(b: wordarrays.Block) -> pd.DataFrame:
    digest = b.hasher()
    own = wordarrays.mix64(np.arange(1, b.n_texts + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    n_words = np.bincount(b.word_text, minlength=b.n_texts)

    words = digest(b.word_start, b.word_end)
    n = len(words)
    n_windows = max(0, n - WINDOW + 1)
    windows = np.zeros(n_windows, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n_windows]
    inside = b.word_text[:n_windows] == b.word_text[n - n_windows:]
    at = np.flatnonzero(inside)
    at = at[_repeated(wordarrays.mix64(windows[at]) ^ own[b.word_text[at]])]
    cover = np.bincount(at, minlength=n + 1) - np.bincount(at + WINDOW, minlength=n + 1)
    repeated = b.word_text[np.cumsum(cover[:n]) > 0]

    line_end = np.flatnonzero(b.data == 10)
    line_start = np.concatenate([[0], line_end[:-1] + 1])
    line_text = np.searchsorted(b.text_start, line_start, side="right") - 1
    worded = np.searchsorted(b.word_start, line_start) < np.searchsorted(b.word_start, line_end)
    line_start, line_end, in_text = line_start[worded], line_end[worded], line_text[worded]
    lines = digest(line_start, line_end) ^ own[in_text]
    order = np.argsort(lines, kind="stable")
    again = order[1:][lines[order[1:]] == lines[order[:-1]]]

    letters = ~wordarrays.SPACE[b.data] & ((b.data & 0xC0) != 0x80)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": b.per_text(letters),
        "n_symbols": b.per_text(_SYMBOL[b.data]),
        "n_dup_lines": np.bincount(in_text[again], minlength=b.n_texts),
        "n_repeat_words": np.bincount(repeated, minlength=b.n_texts),
        "n_lines": np.bincount(in_text, minlength=b.n_texts),
    })


def _of_texts(texts: pd.Series) -> pd.DataFrame:
    parts = [_statistics(b) for b in wordarrays.blocks(texts)]
    return pd.concat(parts, ignore_index=True) if parts else _statistics(wordarrays.block([])).iloc[:0]


def rule_statistics(text: Column) -> Column:
    """Struct of a whole text's rule statistics; all 0 for NULL.

    Words are runs without ASCII white space. ``word_chars``: code points in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a
    word that equal an earlier line; ``n_repeat_words``: words in 8-word windows
    that occur twice or more in the text; ``n_lines``: lines with a word.
    """

    return F.pandas_udf(_of_texts, STATISTICS)(text)


def fails_rules(s: str) -> Column:
    """Too few words, or too many of them in repeated windows."""
    words, repeated = F.col(f"{s}.n_words"), F.col(f"{s}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


def features(s: pd.DataFrame) -> np.ndarray:
    """What the forest looks at: shares that do not depend on a text's length.

    Logarithms keep a few extreme documents from drawing all splits to themselves."""
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    return np.log1p(np.column_stack([s["word_chars"] / words, s["n_symbols"] / words,
                                     s["n_dup_lines"] / lines, s["n_repeat_words"] / words])).astype(np.float32)


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean number of splits that isolate one of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1),
                    np.where(n == 2, 1.0, 0.0))


def _reached(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """The node of a tree that each row reaches after ``level`` splits."""
    node, each = np.zeros(len(x), np.int32), np.arange(len(x))
    for _ in range(level):
        node = 2 * node + 1 + (x[each, feature[node]] > cut[node])
    return node


@dataclass
class Forest:
    """Trees of equal depth; node ``i`` splits into ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    rows: int
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score of each row between 0 and 1; an ordinary row has about 0.5 or less."""
        if not len(self.feature) or not len(x):
            return np.zeros(len(x))
        total = np.zeros(len(x))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            total += length[_reached(x, feature, cut, DEPTH)]
        return 2.0 ** (-total / len(self.feature) / max(float(_mean_path(self.rows)), 1e-9))


def _extents(stats: DataFrame, looked_at: list[list[int]], feature: np.ndarray, cut: np.ndarray, level: int) -> pd.DataFrame:
    """Number of documents, and least and greatest values, in every node of a level of all trees."""
    first, nodes, width = 2 ** level - 1, 2 ** level, max(map(max, looked_at)) + 1
    low, high = [f"low{f}" for f in range(width)], [f"high{f}" for f in range(width)]

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((len(looked_at), nodes), np.int64)
        least = np.full((len(looked_at), width, nodes), np.inf, np.float32)
        most = -least
        for batch in batches:
            x = features(batch)
            for t, own in enumerate(looked_at):
                node = _reached(x, feature[t], cut[t], level) - first
                n[t] += np.bincount(node, minlength=nodes)
                for f in own:
                    np.minimum.at(least[t, f], node, x[:, f])
                    np.maximum.at(most[t, f], node, x[:, f])
        tree, node = np.nonzero(n)
        yield pd.DataFrame({"tree": tree, "node": node + first, "n": n[tree, node]}
                           | {c: least[tree, f, node] for f, c in enumerate(low)}
                           | {c: most[tree, f, node] for f, c in enumerate(high)})

    schema = "tree int, node int, n long, " + ", ".join(f"{c} float" for c in low + high)
    return (stats.select("s.*").mapInPandas(of_task, schema).groupBy("tree", "node")
            .agg(F.sum("n").alias("n"), *[F.min(c).alias(c) for c in low], *[F.max(c).alias(c) for c in high])
            .toPandas().sort_values(["tree", "node"]))


def grow_forests(stats: DataFrame, seed: int = 11) -> list[Forest]:
    """Grow isolation forests over all rows of ``stats`` (rule statistics in ``s``), one level at a time.

    Every node splits its documents at a random value of a random statistic that
    varies in it. Only the extents of the nodes reach this process.
    """
    forests = _looked_at(4)
    looked_at = [own for own in forests for _ in range(TREES)]
    rng, shape = np.random.default_rng(seed), (len(looked_at), 2 ** (DEPTH + 1) - 1)
    feature, cut, length, rows = np.zeros(shape, np.int32), np.full(shape, np.inf, np.float32), np.zeros(shape), 0
    allowed = np.array([[f in own for f in range(4)] for own in looked_at])
    for level in range(DEPTH + 1):
        found = _extents(stats, looked_at, feature, cut, level)
        tree, node, n = (found[c].to_numpy() for c in ("tree", "node", "n"))
        if not len(n):
            break
        rows = rows or int(n[0])
        parent = (node - 1) // 2
        unsplit = (level > 0) & np.isinf(cut[tree, parent])  # equal rows keep the length at which splits ended
        length[tree, node] = np.where(unsplit, length[tree, parent], level + _mean_path(n))
        if level < DEPTH:
            low, high = (found[[f"{c}{f}" for f in range(4)]].to_numpy() for c in ("low", "high"))
            varied = allowed[tree] & (high > low)
            f = np.where(varied, rng.random(varied.shape), -1).argmax(1)
            at = np.arange(len(f))
            low, high = low[at, f], high[at, f]
            feature[tree, node] = f
            with np.errstate(invalid="ignore"):
                cut[tree, node] = np.where(varied.any(1), low + rng.random(len(f)) * (high - low), np.inf)
    parts = [slice(k * TREES, (k + 1) * TREES) for k in range(len(forests))]
    return [Forest(feature[p], cut[p], length[p], rows) for p in parts]


def threshold(score: np.ndarray, good: np.ndarray, bad: np.ndarray, good_weight: float = GOOD_WEIGHT) -> float:
    """The score above which to reject: least cost over the labelled documents.

    ``score`` rises; ``good`` and ``bad`` count the documents that have it. Without any, nothing is rejected.
    """
    if not len(score):
        return 1.0
    cost = good_weight * (good.sum() - np.cumsum(good)) + np.cumsum(bad)
    return float(np.append((score[:-1] + score[1:]) / 2, 1.0)[np.argmin(cost)])


def excess(forests: list[Forest], x: np.ndarray) -> np.ndarray:
    """How far each row is beyond a forest's threshold at most; above 0 it is rejected."""
    return np.max([f.score(x) - f.threshold for f in forests], axis=0)


def _looked_at(width: int) -> list[list[int]]:
    """The statistics of each forest: every one alone, then all together."""
    every = list(range(width))
    return [[k] for k in every] + [every]


def fit(docs: DataFrame, labels: DataFrame) -> list[Forest]:
    """Grow the forests from all ``docs`` and set their thresholds by all labelled ones.

    Some statistics are odd in good documents too. Each statistic has a forest of
    its own, whose threshold shows whether its anomalies are bad, and one forest
    sees them all.

    ``labels`` gives ``quality`` (1 good, 0 bad, NULL ignored) by ``doc_id``.
    Labelled documents that fail the base rules do not count.
    """
    stats = saved(docs.select("doc_id", rule_statistics(F.col("text")).alias("s")), "rule_statistics")
    forests = grow_forests(stats)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = features(batch)
            for k, forest in enumerate(forests):
                yield pd.DataFrame({"forest": k, "step": np.rint(forest.score(x) / STEP), "good": batch["good"] == 1})

    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).dropna()
    counts = (stats.where(~fails_rules("s")).join(known, "doc_id").select("good", "s.*")
              .mapInPandas(scores, "forest int, step int, good boolean").groupBy("forest", "step")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("step"))
    for k, forest in enumerate(forests):
        own = counts[counts["forest"] == k]
        forest.threshold = threshold(own["step"].to_numpy() * STEP, own["good"].to_numpy(), own["bad"].to_numpy())
    return forests


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics and verdict of every row of ``docs``.

    Returns ``row`` (a struct of all columns of ``docs``), ``stats``,
    ``base_failed`` (fewer than 20 words, or over 30 % of them in repeated
    windows), ``anomaly`` (above 0: odder than
    the labelled documents allow) and ``kept``. NULL and empty texts fail the
    base rules. Repeated rows get equal verdicts; an empty table gives an empty
    result.
    """
    for_long_texts(docs.sparkSession)
    forests = fit(docs, labels)

    @F.pandas_udf(STATISTICS + ", anomaly double")
    def look_at(texts: pd.Series) -> pd.DataFrame:
        stats = _of_texts(texts)
        return stats.assign(anomaly=excess(forests, features(stats)))

    return (docs.select(F.struct(*docs.columns).alias("row"))
            .withColumn("stats", look_at("row.text"))
            .withColumn("base_failed", fails_rules("stats"))
            .withColumn("anomaly", F.col("stats.anomaly"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= 0)))
