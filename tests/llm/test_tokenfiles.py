"""Token files against encoding whole texts, and single tokens against their ranges."""

import os
import zlib

import numpy as np
import pytest

from plinth.llm import bpe, queries, tokenfiles


@pytest.mark.parametrize("most", [200, 1 << 16, 1 << 20, 1 << 32])
def test_any_token_is_read_directly(most):
    ids = np.random.default_rng(3).integers(0, most, 3001, dtype=np.uint32)
    ids[::7] = 0
    sizes = np.array([0, 3000, 1])
    file = tokenfiles.TokenFile(tokenfiles.pack(ids, np.array([5, 6, 0]), np.array([True, True, False]), sizes))
    assert len(file) == 3001 and file.sizes.tolist() == [0, 3000, 1] and file.known.tolist() == [True, True, False]
    assert file.tokens().tolist() == ids.tolist()
    assert [file[i] for i in range(len(ids))] == ids.tolist()
    for start, end in [(0, 0), (5, 6), (511, 513), (17, 2900), (2999, 3001), (3001, 3001)]:
        assert file.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        file[3001]


def test_a_file_without_tokens():
    none = np.zeros(0, np.int64)
    assert tokenfiles.TokenFile(tokenfiles.pack(none, none, none, none)).tokens().tolist() == []


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    texts = [None, "", " \n\t ", "one two", "one two", "naïve ¡café! <|endoftext|> Don't", "word " * 30_000, "a b c"]
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(texts * 9)] + [(None, "no id", "y"), (3, "twice", "z"), (3, "twice", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    file = os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)
    monkeypatch.setattr(tokenfiles, "FILE_TOKENS", 1000)
    tokenfiles.write_tokens(docs, f"{scratch}/tokens", file, end_id=1)
    got = sorted(tokenfiles.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    encode = Tokenizer.from_file(file)
    want = [(d, encode.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _ in rows]
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == sorted((d or -1, i) for d, i in want)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda d: (d is not None, d))
    assert [r.start for r in got] == np.cumsum([0] + [len(r.ids) // 4 for r in got])[:-1].tolist()
    index = spark.read.parquet(f"{scratch}/tokens/index").orderBy("start").collect()
    assert len(index) > 5 and sum(r.tokens for r in index) == sum(len(i) for _, i in want)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenfiles.write_tokens(docs, f"{scratch}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY), 1)
    assert tokenfiles.read_tokens(spark, f"{scratch}/tokens").collect() == []


def test_stored_tokens_of_a_folder(spark, odd_dir):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY))
    encode.no_truncation()
    at, want = 0, []
    for d, t in sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect(), key=lambda r: r[0]):
        ids = np.array(encode.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((d, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, queries.stored_tokens(spark, odd_dir).collect())) == want
