"""Token files with direct access to any token, by directly addressable codes.

A token id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
token, the next level the next chunk of those tokens that have one, and so on. A
bitmap per level marks the tokens that continue, and a directory counts the marks
before every block of it. A token's place on the next level is the number of marks
before its own, so any token is read from a few bytes, without decoding its block.

Each file holds the documents of one range of ids, in ascending order. The table
``index`` beside the files names the first token of each. Both are written by Spark,
so they can lie in any store it writes to, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.common import for_long_texts

#: Tokens in a file, unless a single document has more.
FILE_TOKENS = 1 << 24
#: Different words that a worker remembers with their ids; beyond that it begins anew.
REMEMBERED = 300_000
#: Bytes of a bitmap between two entries of its directory.
RANKED = 64
MAGIC = 0x31434144
_HEADER = np.dtype([("magic", "<u4"), ("levels", "<u4"), ("part", "<i8"), ("before", "<i8"),
                    ("documents", "<i8"), ("tokens", "<i8")])


def pack(ids: np.ndarray, doc_ids: np.ndarray, known: np.ndarray, sizes: np.ndarray, part: int = 0,
         before: int = 0) -> bytes:
    """One file: the tokens ``ids`` of consecutive documents with ``sizes`` tokens each.

    ``known`` tells which of ``doc_ids`` are not NULL. The file belongs to range ``part`` of
    the corpus and has ``before`` tokens of that range before it.
    """
    levels, rest = [], ids.astype("<u4")
    while len(rest) or not levels:
        higher = rest >> 8
        more = higher > 0
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANKED), dtype="<u8") if len(bits) else []
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        levels += [np.array([len(rest)], "<i8"), ranks, bits, rest.astype("u1")]
        rest = higher[more]
    header = np.array([(MAGIC, len(levels) // 4, part, before, len(sizes), len(ids))], _HEADER)
    return b"".join(a.tobytes() for a in [header, doc_ids.astype("<i8"), known.astype("u1"), sizes.astype("<i8"), *levels])


class TokenFile:
    """A packed file in memory or mapped from disk (any buffer)."""

    def __init__(self, data):
        self._data, self._at = data, 0
        self.header = self._take(_HEADER, 1)[0]
        if self.header["magic"] != MAGIC:
            raise ValueError("not a token file")
        n = int(self.header["documents"])
        self.doc_ids, self.known, self.sizes = self._take("<i8", n), self._take("?", n), self._take("<i8", n)
        self._levels = []
        for _ in range(self.header["levels"]):
            n = int(self._take("<i8", 1)[0])
            n_bits = -(-n // 8)
            self._levels.append((self._take("<u8", 1 + -(-n_bits // RANKED)), self._take("u1", n_bits), self._take("u1", n)))

    def _take(self, kind, n: int) -> np.ndarray:
        out = np.frombuffer(self._data, kind, n, self._at)
        self._at += out.nbytes
        return out

    def __len__(self) -> int:
        return int(self.header["tokens"])

    @staticmethod
    def _marks_before(level, at: int) -> int:
        """Number of tokens of a level before ``at`` that continue on the next."""
        ranks, bits, _ = level
        byte, bit = divmod(at, 8)
        block = byte // RANKED
        marks = int(ranks[block]) + int(np.bitwise_count(bits[block * RANKED:byte]).sum())
        return marks + (int(bits[byte]) & ((1 << bit) - 1)).bit_count() if bit else marks

    def __getitem__(self, at: int) -> int:
        """The token at one place."""
        if not 0 <= at < len(self):
            raise IndexError(at)
        token = 0
        for shift, level in enumerate(self._levels):
            _, bits, codes = level
            token |= int(codes[at]) << 8 * shift
            if not bits[at // 8] >> at % 8 & 1:
                break
            at = self._marks_before(level, at)
        return token

    def tokens(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """The tokens of the range ``[start, end)``."""
        end = len(self) if end is None else end
        out = np.zeros(end - start, "<u4")
        places = slice(None)
        for shift, level in enumerate(self._levels):
            _, bits, codes = level
            out[places] |= codes[start:end].astype("<u4") << np.uint32(8 * shift)
            more = np.unpackbits(bits[start // 8:-(-end // 8)], bitorder="little")[start % 8:][:end - start].view(bool)
            if not more.any():
                break
            places = np.flatnonzero(more) if shift == 0 else places[more]
            start, end = self._marks_before(level, start), self._marks_before(level, end)
        return out


class _WordEncoder:
    """Token ids of single words, as bytes.

    Words of letters, with or without punctuation behind them, are encoded many at once and
    told apart by the tokens that end a word. Letters and punctuation are remembered apart,
    so a word costs little when only the punctuation behind it is new.
    """

    def __init__(self, vocabulary: str, kind: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._kind, self._known = Tokenizer.from_str(vocabulary), np.dtype(kind), {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        pieces = self._tokenizer.get_vocab(with_added_tokens=True)
        self._ends = np.zeros(max(pieces.values(), default=0) + 1, bool)
        self._ends[[i for piece, i in pieces.items() if suffix and piece.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self._kind) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words made of letters only."""
        groups = [words[at:at + 1000] for at in range(0, len(words), 1000)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups])):
            ends = np.flatnonzero(self._ends[ids]) + 1
            # Every word has an end at least, so equal numbers mean one for each.
            if len(ends) != len(group) or ends[-1] != len(ids):
                self._known.update(zip(group, (i.tobytes() for i in self._encode(group))))
                continue
            data, ends = ids.tobytes(), (ends * self._kind.itemsize).tolist()
            self._known.update(zip(group, (data[s:e] for s, e in zip([0, *ends], ends))))

    def _ids(self, parts: pa.Array) -> pa.Array:
        """The ids of some letters or signs; each that is new is encoded once."""
        parts = parts.dictionary_encode()
        texts = [t.decode("utf-8", "replace") for t in parts.dictionary.cast(pa.binary()).to_pylist()]
        if len(self._known) > REMEMBERED:
            self._known = {}
        new = [t for t in texts if t not in self._known]
        self._learn([t for t in new if t.isalpha()])
        rest = [t for t in new if not t.isalpha()]
        self._known.update(zip(rest, (i.tobytes() for i in self._encode(rest))))
        return pa.array(map(self._known.__getitem__, texts), pa.binary()).take(parts.indices)

    def __call__(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, characters=string.punctuation)
        plain = pc.utf8_is_alpha(letters)
        behind = pc.replace_substring_regex(words, r"^.*?([[:punct:]]*)$", r"\1")
        return pc.binary_join_element_wise(
            self._ids(pc.if_else(plain, letters, words)), self._ids(pc.if_else(plain, behind, "")), b"")


@lru_cache(maxsize=1)
def _word_encoder(vocabulary: str, kind: str) -> _WordEncoder:
    """The encoder of this worker, which the tasks that it runs one after another share."""
    return _WordEncoder(vocabulary, kind)


def _token_ids(texts: pa.Array, encoder: _WordEncoder, end: bytes) -> list[bytes]:
    """The ids of each text, followed by ``end``; every different word is encoded once."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    encoded = pa.concat_arrays([encoder(words.dictionary), pa.array([end], pa.binary())])
    # The end of a text is one more word.
    sizes = lists.value_lengths().to_numpy()
    at = np.insert(words.indices.to_numpy(), np.cumsum(sizes), len(encoded) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, encoded.take(pa.array(at))), b"").to_pylist()


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text of ``docs`` and write the ids as token files under ``path``.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``. Documents follow each other
    by ascending id, those without an id first; repeated rows are all written. Each ends
    with ``end_id``, which is all that NULL and blank texts have. No special tokens are
    added; those written in a text are recognised. ``tokenizer_file`` is a ``tokenizers``
    JSON file whose splitting rule drops white space and parts letters from punctuation, so
    that words are encoded by themselves.
    An empty table gives an index without files.
    """
    from tokenizers import Tokenizer

    for_long_texts(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    largest = max(end_id, *Tokenizer.from_str(text).get_vocab(with_added_tokens=True).values())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(text)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, size = TaskContext.get().partitionId(), 0, [], 0
        width, end, encoder = np.dtype(kind).itemsize, np.array([end_id], kind).tobytes(), _word_encoder(vocabulary.value, kind)

        def file() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(i for _, i in held), kind)
            sizes = np.array([len(i) // width for _, i in held])
            doc_ids = np.array([d or 0 for d, _ in held], np.int64)
            known = np.array([d is not None for d, _ in held])
            return pa.RecordBatch.from_arrays([pa.array([pack(ids, doc_ids, known, sizes, part, before)], pa.binary())], ["file"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _token_ids(batch["text"], encoder, end)):
                if held and size + len(ids) > FILE_TOKENS * width:
                    yield file()
                    before, held, size = before + size // width, [], 0
                held.append((doc_id, ids))
                size += len(ids)
        if held:
            yield file()

    order = ["doc_id", F.xxhash64("text")]
    files = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(build, "file binary")
    # The text writer puts the bytes of one row into each file, followed by a line feed.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(os.path.join(path, "files"))
    _index(_files(docs.sparkSession, path)).write.parquet(os.path.join(path, "index"))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(os.path.join(path, "files")).filter("length > 0").select("path", "content")


def _index(files: DataFrame) -> DataFrame:
    """``(path, part, start, tokens, documents)``: the first token and the size of each file.

    A file knows the tokens before it in its part of the corpus, so only one sum for
    each part, not one for each file, passes through a single task.
    """
    names = ["part", "before", "documents", "tokens"]

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(batch["head"].to_pylist()), _HEADER)
            yield pa.RecordBatch.from_arrays([batch["path"], *(pa.array(found[n]) for n in names)], ["path", *names])

    listed = (files.select("path", F.substring("content", 1, _HEADER.itemsize).alias("head"))
              .mapInArrow(heads, "path string, " + ", ".join(f"{n} long" for n in names)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = listed.groupBy("part").agg(F.sum("tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return listed.join(parts, "part").select("path", "part", (F.col("start") + F.col("before")).alias("start"), "tokens", "documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the token files under ``path``.

    ``start`` is the number of tokens of all documents before it, ``ids`` holds its
    tokens as little-endian unsigned 32-bit numbers.
    """
    for_long_texts(spark)
    # One number for each task that wrote files.
    index = spark.read.parquet(os.path.join(path, "index"))
    starts = spark.sparkContext.broadcast(dict(map(tuple, index.groupBy("part").agg(F.min("start")).collect())))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content.as_buffer())
                start = starts.value[int(file.header["part"])] + int(file.header["before"])
                ends = np.cumsum(file.sizes)
                step = 1000
                for at in range(0, len(ends), step):
                    some = ends[at:at + step]
                    first = int(some[0] - file.sizes[at])
                    offsets = np.concatenate([[first], some]) - first
                    ids = file.tokens(first, int(some[-1])).tobytes()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(file.doc_ids[at:at + step], pa.int64(), mask=~file.known[at:at + step]),
                        pa.array(start + first + offsets[:-1], pa.int64()),
                        pa.array([ids[4 * s:4 * e] for s, e in zip(offsets.tolist(), offsets[1:].tolist())], pa.binary())],
                        ["doc_id", "start", "ids"])

    return _files(spark, path).select("content").mapInArrow(unpack, "doc_id long, start long, ids binary")
