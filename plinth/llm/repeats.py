"""Removing long repeated passages with merged Burrows-Wheeler transforms.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere else is
removed. Two equal strings contain the same 32-byte anchor, the one with the smallest
hash, at the same place. Texts are therefore cut into pieces of neighbouring strings
with a common anchor, and strings need to be compared only between pieces whose anchors
agree. Pieces that are equal as a whole are merged before their texts are looked at.
An anchor with very many different pieces, as at the edge of a passage that many texts
quote, is split further by the bytes around it.

The pieces left are searched in shards. Each shard's suffixes are sorted once. The
shards' transforms are then merged by refining their interleaving: each pass orders the
merged suffixes by two more symbols, using only the symbols before them. Suffixes that
no pass has told apart share a prefix of ``LENGTH`` bytes and mark a repeated string.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm import wordarrays
from plinth.llm.common import for_long_texts, saved

LENGTH, ANCHOR = 200, 32
SHARDS = 3
#: Bytes of pieces merged at a time; pieces of one group stay together.
MERGED_BYTES = 100_000
#: Different pieces that are searched as one group at most.
GROUP = 1000
#: Neighbouring places of the anchor in a string that share a group when an anchor is split.
PLACES = 13
RANGES = "array<struct<start: long, end: long>>"
PIECES = "row long, start long, n long, lead long, anchor long, piece long"


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of ``x[i:i + width]`` for every ``i`` where that fits."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    rows = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _cut(b: wordarrays.Block, rows: np.ndarray) -> pd.DataFrame:
    """Pieces of a block: first string's place, number of strings, place of the anchor in them, anchor and hash."""
    size, place = len(b.data), 1 << 28
    digest = b.hasher()
    at = np.arange(max(0, size - ANCHOR + 1))
    grams = digest(at, at + ANCHOR)
    order = (grams & ~np.uint64(place - 1)) | at.astype(np.uint64)
    least = _window_minimum(order, LENGTH - ANCHOR + 1) & np.uint64(place - 1)
    text_end = np.append(b.text_start[1:], size) - 1
    text = np.repeat(np.arange(b.n_texts), text_end + 1 - b.text_start)
    start = np.arange(len(least))
    start = start[start + LENGTH <= text_end[text[:len(least)]]]
    anchor = least[start].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(start) != 1)])[:len(start)])
    first, n = start[new], np.diff(np.append(new, len(start)))
    return pd.DataFrame({
        "row": rows[text[first]], "start": first - b.text_start[text[first]], "n": n, "lead": anchor[new] - first,
        "anchor": grams[anchor[new]].view(np.int64), "piece": digest(first, first + n + LENGTH - 1).view(np.int64)})


def pieces(texts: DataFrame) -> DataFrame:
    """Cut ``(row, text)`` into pieces, one row each."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, rows = 0, batch["row"].to_numpy()
            for b in wordarrays.blocks(batch["text"]):
                yield _cut(b, rows[done:done + b.n_texts])
                done += b.n_texts

    return texts.mapInPandas(cut, PIECES)


def _suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least, by doubling."""
    n, width = len(data), 8
    padded = np.append(data, np.zeros(width, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for at in range(width):
        key = (key << np.uint64(8)) | padded[at:at + n]
    rank = np.empty(n, np.uint64)
    while True:
        order = np.argsort(key)
        new = np.concatenate([[False], np.diff(key[order]) != 0])
        rank[order] = np.cumsum(new).astype(np.uint64)
        if width >= depth or new[1:].all():
            return order
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + np.uint64(1) if width < n else 0
        key = (rank << np.uint64(32)) | after
        width *= 2


def repeated_strings(texts: list[bytes], length: int = LENGTH, shards: int = SHARDS) -> list[np.ndarray]:
    """For each text, the places where a string of ``length`` bytes starts that also starts elsewhere."""
    if not any(texts):
        return [np.zeros(0, np.int64) for _ in texts]
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # 0 ends a text
    cuts = np.unique(np.append(begin[np.searchsorted(begin, np.arange(shards) * len(data) // shards) % len(begin)], 0))
    suffix = np.concatenate([s + _suffix_order(data[s:e], length) for s, e in zip(cuts, np.append(cuts[1:], len(data)))])
    rank = np.empty(len(data), np.int32)
    rank[suffix] = np.arange(len(data), dtype=np.int32)

    merged, prefix = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.int32)
    for width, passes in ((2, length // 2), (1, length % 2)):
        if not passes:
            continue
        before = data[suffix - 1].astype(np.uint16)  # the shards' transforms
        if width == 2:
            before |= data[suffix - 2].astype(np.uint16) << np.uint16(8)
        longer = rank[suffix - width]
        for _ in range(passes):
            symbol = before[merged]
            order = np.argsort(symbol, kind="stable")
            merged, symbol, prefix = longer[merged[order]], symbol[order], prefix[order]
            new = np.ones(len(merged) + 1, bool)
            new[1:-1] = (symbol[1:] != symbol[:-1]) | (prefix[1:] != prefix[:-1])
            open_ = ~(new[1:] & new[:-1])  # a suffix told apart from all others stays so
            merged, prefix = merged[open_], np.cumsum(new[:-1], dtype=np.int32)[open_]
    found = np.sort(suffix[merged])
    text = np.searchsorted(begin, found, side="right") - 1
    inside = found + length < begin[text] + sizes[text]
    found, text = found[inside] - begin[text[inside]], text[inside]
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return [found[s:e] for s, e in zip(ends[:-1], ends[1:])]


def _ranges(starts: np.ndarray, length: int = LENGTH) -> list[dict]:
    """Byte ranges covered by strings that start at sorted places."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return [{"start": int(s), "end": int(e)} for s, e in zip(
        starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length)]


def _may_repeat(held: pd.DataFrame) -> np.ndarray:
    """Which pieces can share a string with another one.

    A common string reaches at least half of what it has beside the anchor to one
    side of it. Pieces that share neither side with another piece are left out.
    """
    side = (LENGTH - ANCHOR) // 2
    before = [d[at - side:at + ANCHOR] if at >= side else None for d, at in zip(held["data"], held["lead"])]
    after = [d[at:at + ANCHOR + side] if at + ANCHOR + side <= len(d) else None
             for d, at in zip(held["data"], held["lead"])]
    n_before, n_after = Counter(before), Counter(after)
    return np.array([(b is not None and n_before[b] > 1) or (a is not None and n_after[a] > 1)
                     for b, a in zip(before, after)], bool)


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated ranges of each piece; pieces arrive sorted by group."""
    def solve(held: pd.DataFrame) -> pd.DataFrame:
        held = held[_may_repeat(held)]
        found = repeated_strings(list(held["data"]))
        return pd.DataFrame({"anchor": held["anchor"], "piece": held["piece"],
                             "ranges": pd.Series([_ranges(f + skip) for f, skip in zip(found, held["skip"])],
                                                 index=held.index, dtype=object)})

    rest = None
    for batch in batches:
        held = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        groups = held["group"].to_numpy()
        ends = np.append(np.flatnonzero(np.diff(groups)) + 1, len(groups))
        size, start = np.cumsum(held["data"].str.len().to_numpy()), 0
        for end in ends[:-1]:
            if size[end - 1] - (size[start - 1] if start else 0) >= MERGED_BYTES:
                yield solve(held.iloc[start:end])
                start = end
        rest = held.iloc[start:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield solve(rest)


def _searched(data: DataFrame) -> DataFrame:
    """``(anchor, piece, ranges)`` of the pieces that share a string with another piece of their ``group``.

    ``data`` leaves out the first ``skip`` bytes of a piece. No string of a piece may come twice.
    """
    return (data.repartition("group").sortWithinPartitions("group")
            .mapInPandas(_search, f"anchor long, piece long, ranges {RANGES}").filter(F.size("ranges") > 0))


def _split_search(data: DataFrame) -> DataFrame:
    """The same as ``_searched`` for anchors with any number of pieces.

    Strings with the anchor at one of ``PLACES`` neighbouring places have all but a few
    bytes in common. Pieces are grouped by these bytes, once for each such run of places.
    Groups that are still large are split into their single strings, which are counted.
    """
    keys, data = ["anchor", "piece"], data.drop("group", "skip")
    least = F.col("lead") + LENGTH - F.length("data")  # the anchor's place in a piece's last string; ``lead`` in its first

    def part(at: Column, size: Column) -> Column:
        return F.substring(F.col("data"), (F.col("lead") - at + 1).cast("int"), size.cast("int"))

    runs = data.select(*keys, "lead", "data", F.explode(F.sequence(
        F.floor(least / PLACES), F.floor(F.col("lead") / PLACES))).alias("run")).select(
        *keys, "run", F.xxhash64("anchor", "run", part(F.col("run") * PLACES, F.lit(LENGTH - PLACES + 1))).alias("group"))
    runs = saved(runs, "piece-runs")
    sizes = saved(runs.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1"), "group-sizes")
    runs = saved(runs.join(sizes, "group"), "grouped-pieces")
    low = F.greatest(least, F.col("run") * PLACES)
    high = F.least(F.col("lead"), F.col("run") * PLACES + PLACES - 1)
    few = data.join(runs.filter(F.col("size") <= GROUP), keys).select(
        "group", *keys, high.alias("lead"), (F.col("lead") - high).alias("skip"),
        part(high, high - low + LENGTH).alias("data"))
    strings = data.join(runs.filter(F.col("size") > GROUP), keys).select(
        *keys, "lead", "data", F.explode(F.sequence(low, high)).alias("at")).select(
        *keys, (F.col("lead") - F.col("at")).alias("start"), F.xxhash64("anchor", "at", part(F.col("at"), F.lit(LENGTH))).alias("string"))
    strings = saved(strings, "strings")
    again = saved(strings.groupBy("string").agg(F.count("*").alias("times")).filter("times > 1").select("string"),
                  "repeated-strings")
    counted = strings.join(again, "string").select(*keys, F.array(F.struct(
        "start", (F.col("start") + LENGTH).alias("end"))).alias("ranges"))
    return _searched(few).union(counted).groupBy(*keys).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """``(row, ranges)``: the byte ranges of each text of ``(row, text)`` covered by repeated strings.

    Ranges may overlap. Texts without any are left out.
    """
    keys = ["anchor", "piece"]
    cut = saved(pieces(texts), "pieces")
    anchors = saved(cut.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("piece").alias("low"), F.max("piece").alias("high"))
        .filter("times > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")), "repeated-anchors")
    shared = saved(cut.join(anchors, "anchor"), "repeated-pieces")
    kinds = saved(shared.filter("mixed").groupBy(*keys).agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "n", "lead")).alias("at")), "distinct-pieces")
    unsure = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("times").alias("times"))
              .filter("times = 1").select("anchor", (F.col("kinds") > GROUP).alias("crowded")))
    # The texts are shuffled once, for the pieces of all groups.
    data = saved(texts.dropDuplicates(["row"]).join(
        kinds.join(unsure, "anchor").select(*keys, "crowded", "at.*"), "row").select(
        F.col("anchor").alias("group"), *keys, "crowded", "lead", F.lit(0).cast("long").alias("skip"), F.substring(
            F.col("text").cast("binary"), F.col("start").cast("int") + 1,
            (F.col("n") + LENGTH - 1).cast("int")).alias("data")), "piece-texts")
    found = _searched(data.filter("not crowded").drop("crowded"))
    crowded = data.filter("crowded").drop("crowded")
    if not crowded.isEmpty():
        found = found.union(_split_search(crowded))

    def whole(n: str) -> Column:
        return F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col(n) + LENGTH - 1).alias("end")))

    # One small table of answers, so that the pieces meet it in a single join, which can split frequent pieces.
    answers = saved(kinds.join(found, keys, "left").select(
        *keys, F.when(F.col("times") > 1, whole("at.n")).otherwise(F.col("ranges")).alias("ranges"))
        .filter("ranges is not null"), "repeated-ranges")
    alone = shared.filter("not mixed").select("row", "start", whole("n").alias("ranges"))
    several = shared.filter("mixed").join(answers, keys).select("row", "start", "ranges")
    return (alone.union(several).select("row", F.transform("ranges", lambda r: F.struct(
        (r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end"))).alias("ranges"))
        .groupBy("row").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that are left; a cut may fall inside a character.
    ``n_spans`` counts the maximal removed runs. Matches never cross documents.
    Repeated rows repeat each other's whole text. NULL counts as empty; texts of
    fewer than ``LENGTH`` bytes are never touched.
    """
    for_long_texts(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("doc_id", "text").alias("row"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def remove(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(text, ranges):
            data = t.encode("utf-8", "surrogatepass")
            if found is None or not len(found):
                out.append((data, len(data), 0, 0))
                continue
            edge = np.array([(r["start"], r["end"]) for r in found])
            depth = np.bincount(edge[:, 0], minlength=len(data) + 1) - np.bincount(edge[:, 1], minlength=len(data) + 1)
            gone = np.cumsum(depth[:-1]) > 0
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()),
                        int((np.diff(gone, prepend=False) & gone).sum())))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    ranges = saved(repeated_ranges(texts.select("row", "text")), "removed-ranges")
    return (texts.join(ranges, "row", "left").select("doc_id", remove("text", "ranges").alias("r"))
            .select("doc_id", "r.*"))
