"""BPE encoding and decoding of whole texts through a table of distinct words.

White space separates the tokens of this kind of vocabulary, so a text's ids are
its words' ids in order. Texts are gathered into blocks. The distinct words of all
blocks are brought together by a hash of the word and each is encoded once; the ids
return to the blocks that use the word and are put at its positions there. What is
shuffled are the compressed texts and lists of each block's distinct words, never
single words by position.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.ipc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plinth.llm.common import for_long_texts

#: Lower-casing vocabulary with word ends, in the folder of tokenizer files.
WORD_VOCABULARY = "word_bpe_49k.json"
#: Bytes of text in a block; larger blocks share more words and need more memory.
BLOCK_BYTES = 8_000_000
#: Texts compressed together.
PACK_BYTES = 4_000_000
#: Parts of the table of distinct words, by a hash of the word.
PARTS = 1024
#: Texts decoded at a time.
DECODED = 500
#: Encoded words that a task remembers; beyond it the part is begun anew.
REMEMBERED = 500_000


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[bytes]]]:
    """``(ids, texts)`` of consecutive rows, up to about ``most`` bytes of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            if texts and size + len(data) > most:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(data)
            size += len(data)
    if texts:
        yield ids, texts


def _block_id(number: int) -> int:
    return (TaskContext.get().partitionId() << 32) + number


def _by_part(texts: list[bytes]) -> dict[int, list[bytes]]:
    """The distinct words of some texts, sorted, by their part of the table of words."""
    words: set[bytes] = set()
    for text in texts:
        words.update(text.split())
    parts = defaultdict(list)
    for word in sorted(words):
        parts[zlib.crc32(word) % PARTS].append(word)
    return parts


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(block, part, words)``: the distinct words of each block, listed by part."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for number, (_, texts) in enumerate(_runs(batches, BLOCK_BYTES)):
        parts = _by_part(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_block_id(number)] * len(parts), pa.int64()), pa.array(list(parts), pa.int32()),
             pa.array([pack(b"\n".join(p)) for p in parts.values()], pa.binary())], ["block", "part", "words"])


def _block_texts(doc_id: pa.DataType):
    """``(block, texts)``: the documents of each block, compressed in packs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, texts) in enumerate(_runs(batches, BLOCK_BYTES)):
            rows = pa.RecordBatch.from_arrays([pa.array(ids, doc_id), pa.array(texts, pa.binary())], ["doc_id", "text"])
            step = max(1, len(texts) * PACK_BYTES // max(1, rows.nbytes))
            for at in range(0, len(texts), step):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                    out.write_batch(rows.slice(at, step))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_block_id(number)]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                    ["block", "texts"])

    return pack


class _Encoder:
    """Encodes lists of words; made anew in each task from the vocabulary's text."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        texts = [w.decode("utf-8", "replace") for w in words]
        return [np.array(e.ids, "<i4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _narrow(ids: list[bytes]) -> bytes:
    """Ids of a list of words as one string: bytes per id, numbers of ids, then the ids."""
    numbers = np.frombuffer(b"".join(ids), "<i4")
    kind = np.dtype("<u2") if numbers.max(initial=0) < 1 << 16 else np.dtype("<i4")
    return (bytes([kind.itemsize]) + np.array([len(i) // 4 for i in ids], "<i4").tobytes()
            + numbers.astype(kind).tobytes())


def _wide(packed: bytes, n: int) -> list[bytes]:
    """The ids of each of ``n`` words, as 32-bit numbers, from :func:`_narrow`."""
    ends = np.cumsum(np.frombuffer(packed, "<i4", n, 1)) * 4
    numbers = np.frombuffer(packed, "<u2" if packed[0] == 2 else "<i4", offset=1 + 4 * n).astype("<i4").tobytes()
    return [numbers[s:e] for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())]


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every whole text of ``docs``.

    ``decoded`` adds the text of the ids as :func:`decode` does, in the same task, so
    that the ids need not go through a second Python process.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, readable where the job is
    started, whose splitting rule drops white space. No special tokens are added;
    those written in a text are recognised. NULL and blank texts have no ids.
    Repeated rows are encoded and returned as often as they occur.

    ``docs`` should be a stored table: its rows are read twice and should arrive
    in the same blocks. Where a block's words turn out to differ, they are encoded
    on the spot, so the result does not depend on it.
    """
    for_long_texts(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    table = docs.sparkSession.sparkContext.broadcast(pieces(tokenizer_file)) if decoded else None
    texts = docs.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    arrow_id = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known, at = _Encoder(vocabulary.value), {}, None
        pack, unpack = zstandard.ZstdCompressor(level=3).compress, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            packs = []
            for part, words in zip(batch["part"].to_pylist(), batch["words"].to_pylist()):
                if part != at or len(known) > REMEMBERED:
                    known, at = {}, part
                listed = unpack(words).split(b"\n")
                if new := [w for w in listed if w not in known]:
                    known.update(zip(new, encoder(new)))
                ids = [known[w] for w in listed]
                packs.append((zlib.crc32(b"\n".join(listed)), pack(_narrow(ids))))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["part"], pa.array([p[0] for p in packs], pa.int64()),
                 pa.array([p[1] for p in packs], pa.binary())], ["block", "part", "check", "ids"])

    def place(packs: pa.Table, words: pa.Table) -> pa.Table:
        rows = pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packs["texts"])
        texts = [t.as_buffer().to_pybytes() for t in rows["text"]]
        unpack = zstandard.ZstdDecompressor().decompress
        encoded = {p: (c, i) for p, c, i in zip(*(words[k].to_pylist() for k in ("part", "check", "ids")))}
        known = {}
        for part, listed in _by_part(texts).items():
            check, ids = encoded.get(part, (None, b""))
            same = check == zlib.crc32(b"\n".join(listed))
            known.update(zip(listed, _wide(unpack(ids), len(listed)) if same else _Encoder(vocabulary.value)(listed)))
        ids = [b"".join(map(known.__getitem__, t.split())) for t in texts]
        offsets = np.cumsum([0] + [len(i) // 4 for i in ids]).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4")))
        out = pa.table({"doc_id": rows["doc_id"].combine_chunks(), "ids": lists})
        if table is None:
            return out
        return pa.Table.from_batches(_decoded(out.to_batches(), pa.array(table.value, pa.string())))

    words = (texts.mapInArrow(_block_words, "block long, part int, words binary")
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(encode_words, "block long, part int, check long, ids binary"))
    packs = texts.mapInArrow(_block_texts(arrow_id), "block long, texts binary")
    return packs.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        place, f"doc_id {id_type}, ids array<int>" + ", decoded string" * decoded)


def pieces(tokenizer_file: str) -> list[str]:
    """The text of every token id, in order of the ids."""
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    table = [""] * (max(ids.values(), default=-1) + 1)
    for piece, at in ids.items():
        table[at] = piece
    return table


def _decoded(batches: Iterable[pa.RecordBatch], known: pa.Array) -> Iterator[pa.RecordBatch]:
    """The rows with ``decoded`` added, some texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED):
            rows = batch.slice(at, DECODED)
            ids = rows["ids"]
            offsets = np.cumsum([0] + pc.fill_null(pc.list_value_length(ids), 0).to_pylist()).astype(np.int32)
            found = pa.ListArray.from_arrays(offsets, pc.take(known, ids.flatten()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pc.binary_join(found, " ")],
                                             [*rows.schema.names, "decoded"])


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``: each id of ``ids`` looked up in the table of pieces, joined by spaces.

    This is how vocabularies without a decoding rule are decoded. The table's size
    is that of the vocabulary, so it is sent to every task.
    """
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_file))

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _decoded(batches, pa.array(table.value, pa.string()))

    return encoded.mapInArrow(join_pieces, StructType([*encoded.schema, StructField("decoded", StringType())]))


def digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the text decoded from them."""
    return encode(docs, tokenizer_file, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
