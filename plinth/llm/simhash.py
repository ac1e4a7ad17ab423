"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are linked when they differ in few bits. To find such pairs without
comparing all of them, each fingerprint is embedded as its number of set bits in
every two-bit segment. The Manhattan distance of two embeddings never exceeds the
number of differing bits, so close fingerprints lie close in that grid: among
``GROUPS`` groups of segments, at most ``bits`` can differ and the others agree.
Each choice of agreeing groups is one grid cell of a fingerprint. Within a cell,
the Manhattan distance and then the exact number of differing bits are checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.common import saved
from plinth.llm.components import connected_components

SHINGLE = 4
BITS = 4
#: One more agreeing group makes cells smaller and more numerous: with 4 bits, 3 of 7 groups agree.
AGREEING = 3
SEED = 42
_PAIRS = 0x5555555555555555
#: Links held in a task before they are reduced to a spanning forest.
_HELD = 2_000_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles as a signed 64-bit number.

    Repeated shingles count each time. A text with fewer words is one shingle; a
    text without words, or NULL, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends)]
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 8192):
        h = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[at:min(at + 8192, n)], last[at:at + 8192])],
                     np.uint64)
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``fingerprint`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(*keys, of("text").alias("fingerprint"))


def _segment_counts(x: Column) -> Column:
    """Set bits of each two-bit segment, written in unary (00, 01, 11) in its place.

    The differing bits of two such numbers are the Manhattan distance of the counts.
    """
    low = x.bitwiseAND(F.lit(_PAIRS))
    high = F.shiftrightunsigned(x, 1).bitwiseAND(F.lit(_PAIRS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _segment_counts_of(x: np.ndarray) -> np.ndarray:
    """The same for an array of unsigned fingerprints."""
    pairs = np.uint64(_PAIRS)
    low, high = x & pairs, (x >> np.uint64(1)) & pairs
    return ((low & high) << np.uint64(1)) | low | high


def _cell_masks(bits: int, agreeing: int) -> list[int]:
    """Signed bit masks over the segments, one for each choice of agreeing groups."""
    groups = np.array_split(np.arange(32), min(32, bits + agreeing))
    masks = []
    for chosen in combinations(groups, len(groups) - bits):
        mask = sum(3 << (2 * int(s)) for s in np.concatenate(chosen))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest node of its component, for the links ``a - b``."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _close_in_cells(cell: np.ndarray, fingerprint: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links among the rows of equal cells (sorted by cell) at most ``bits`` apart."""
    x = fingerprint.view(np.uint64)
    counts = _segment_counts_of(x)
    ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
    end = np.repeat(ends, np.diff(np.concatenate([[0], ends])))
    found, held = [], 0
    i, step = np.arange(len(cell)), 1
    while len(i := i[i + step < end[i]]):
        j = i + step
        near = np.bitwise_count(counts[i] ^ counts[j]) <= bits
        p, q = i[near], j[near]
        exact = np.bitwise_count(x[p] ^ x[q]) <= bits
        found.append((fingerprint[p[exact]], fingerprint[q[exact]]))
        held += int(exact.sum())
        if held > _HELD:
            found = [spanning_forest(*map(np.concatenate, zip(*found)))]
            held = 0
        step += 1
    if not found:
        return fingerprint[:0], fingerprint[:0]
    return spanning_forest(*map(np.concatenate, zip(*found)))


def close_fingerprints(prints: DataFrame, bits: int = BITS, agreeing: int = AGREEING) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values at most ``bits`` apart.

    Whole chains are connected, but not every close pair is listed: a task reduces
    what it finds to a spanning forest, so a dense group costs links in proportion
    to its size. Rows arrive sorted by cell in batches; only the cell at a batch's
    end waits for the next one.
    """
    cells = F.array(*[F.struct(F.lit(k).alias("k"), F.col("counts").bitwiseAND(F.lit(m)).alias("v"))
                      for k, m in enumerate(_cell_masks(bits, agreeing))])
    placed = (prints.select("fingerprint", _segment_counts(F.col("fingerprint")).alias("counts"))
              .select("fingerprint", F.explode(cells).alias("c"))
              .select(F.xxhash64("c.k", "c.v").alias("cell"), "fingerprint"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            now = [batch[c].to_numpy() for c in ("cell", "fingerprint")]
            if rest is not None:
                now = [np.concatenate(both) for both in zip(rest, now)]
            whole = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
            a, b = _close_in_cells(*(v[:whole] for v in now), bits)
            rest = [v[whole:] for v in now]
            yield pd.DataFrame({"a": a, "b": b})
        if rest is not None:
            a, b = _close_in_cells(*rest, bits)
            yield pd.DataFrame({"a": a, "b": b})

    return (placed.repartition("cell").sortWithinPartitions("cell").mapInPandas(link, "a long, b long").distinct())


def _groups(prints: DataFrame, bits: int) -> DataFrame:
    """``(fingerprint, root, first)``: the group and the smallest ``doc_id`` of each distinct fingerprint."""
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    member = connected_components(close_fingerprints(nodes, bits))
    return nodes.join(member, nodes.fingerprint == member.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints at most ``bits`` apart, the document itself included. Texts
    without words share fingerprint 0 and are linked like any others. Rows
    without an id are linked too but never name a component: a component of such
    rows alone has a NULL id. Repeated rows are returned as often as they occur.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    rooted = _groups(prints, bits)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = saved(rooted.join(named, "root").select("fingerprint", "component_id"), "components")
    return prints.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``docs`` without near duplicates: one row of each group stays, the one with the smallest id.

    Rows without an id come last. Of rows that are equal in all columns, one stays.
    """
    row = F.xxhash64(*docs.columns).alias("row")
    prints = saved(fingerprints(docs.select("doc_id", "text", row), shingle, ("doc_id", "row")), "fingerprints")
    groups = saved(_groups(prints, bits).select("fingerprint", "root"), "groups")
    placed = saved(prints.join(groups, "fingerprint").groupBy("root", "row").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("times")), "grouped-rows")
    first = saved(placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
                  .select("root", F.col("first.row").alias("first")), "first-rows")
    marked = saved(placed.join(first, "root").select("row", (F.col("row") == F.col("first")).alias("stays"), "times")
                   .filter("not stays or times > 1"), "near-duplicates")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), row)
    alone = rows.join(marked, "row", "left_anti")
    equal = rows.join(marked.filter("stays"), "row", "left_semi").dropDuplicates(["row"])
    return alone.union(equal).select("doc.*")
