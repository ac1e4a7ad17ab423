"""The corpus operators against plain versions of what they compute."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from plinth.llm import (bpe, components, hamming, language, lines, mixing, pii, quality, repeats, simhash, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, size int, copies int, ranges int"
LONG = " ".join(f"w{i % 977}x{i % 31}" for i in range(20_000))
#: Made up for the test: NULLs in every column, blank and very long texts, ties and repeated rows.
TEXTS = [None, "", "   \n\t", "one", "Same text here for you", "Same text here for you", LONG,
         "call +1 (212) 555-0100 or mail a.b@x.example now", "naïve ¡café! <|endoftext|> don't", "..." * 50,
         "\n".join(["menu home about", "first own line", "menu home about"]), "9.9.9.9 and 4111 1111 1111 1111"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", None, 1, 2, 3, 4) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i == 3 else i % 3 == 0) for i in range(9)],
                                 "doc_id long, quality int, toxic boolean")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_VOCABULARY)


def operators(labels, tokenizer):
    return {
        "language": lambda d: language.identify(d, language.learn(d)),
        "personal data": pii.personal_data,
        "mix": mixing.mix,
        "quality": lambda d: quality.judge(d, labels),
        "tokens": lambda d: bpe.digests(d, tokenizer),
        "toxicity": lambda d: toxicity.tag(d, toxicity.learn(d, labels)),
        "repeats": repeats.drop_repeats,
        "near duplicates": simhash.near_duplicates,
        "lines": lines.drop_boilerplate,
    }


@pytest.mark.parametrize("name", list(operators(None, None)))
def test_odd_rows_and_empty_tables(spark, odd, labels, tokenizer, name):
    run = operators(labels, tokenizer)[name]
    assert len(run(odd).collect()) == odd.count()
    assert run(odd.limit(0)).collect() == []


def test_pipeline_keeps_the_columns_and_survives_odd_rows(spark, odd, labels, scratch):
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    for docs in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, docs, scratch)
            assert out.columns == docs.columns
            out.collect()


def test_mix_meets_the_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 90 + 1).cast("int"))
                                    .alias("text"), F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b").alias("source"))
    rows = mixing.mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    total = sum(r["size"] for r in rows)
    for size, target in {(r.source_size, r.target) for r in rows}:
        taken = sum(r["copies"] * r["size"] for r in rows if r.source_size == size)
        assert abs(taken - target) <= 0.03 * target + 90 and target <= 3 * size + 1e-6
    assert abs(sum(t for _, t in {(r.source_size, r.target) for r in rows}) - total) < 1e-3 * total
    assert len(mixing.mixed_documents(docs).collect()) == sum(r["copies"] for r in rows)


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-2**62, 2**62, 60)
    values = [int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, replace=False)) for b in base for n in (0, 2, 4, 7)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    near = components.connected_components(simhash.close_fingerprints(prints)).collect()
    group = {r["node"]: r["root"] for r in near}
    wanted = {v: v for v in values}
    for _ in range(6):
        for a in values:
            for b in values:
                if bin((a ^ b) & (2**64 - 1)).count("1") <= 4:
                    wanted[a] = wanted[b] = min(wanted[a], wanted[b])
    assert {v: group.get(v, v) for v in values} == wanted

    words = "The quick Brown fox jumps over the lazy dog".lower().split()
    h = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(6)]
    bits = sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in h) > 6)
    assert simhash.fingerprint("The quick Brown\tfox jumps over the lazy dog") % 2**64 == bits


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three)]
    left = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, one), (2, two), (None, three)])


def test_repeated_strings_match_counting():
    rng = np.random.default_rng(4)
    for length in (3, 8, 21):
        for _ in range(40):
            texts = [bytes(rng.choice([97, 98], rng.integers(0, 50)).astype(np.uint8)) for _ in range(rng.integers(1, 8))]
            count = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
            wanted = [[i for i in range(len(t) - length + 1) if count[t[i:i + length]] > 1] for t in texts]
            assert [f.tolist() for f in repeats.repeated_strings(texts, length)] == wanted


def test_repeated_passages_go_and_the_rest_stays(spark):
    letters = np.random.default_rng(6)
    text = lambda n: "".join(letters.choice(list("abcdefgh é"), n))
    shared, ends = text(400), [text(300) for _ in range(4)]
    texts = [ends[0] + shared + ends[1], ends[2] + shared, ends[3], shared[:150]]
    rows = repeats.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in rows}
    assert kept == {0: ends[0] + ends[1], 1: ends[2], 2: ends[3], 3: shared[:150]}


def test_pieces_of_a_crowded_anchor_are_searched_in_bounded_groups(spark, monkeypatch):
    letters = np.random.default_rng(7)
    text = lambda n: "".join(letters.choice(list("abcdefgh"), n))
    shared, parts = text(500), [text(150) for _ in range(4)]
    texts = [text(250) + parts[i % 4][i % 9 * 10:] + shared[i % 3:] + text(250) for i in range(60)] + [text(900)]
    count = Counter(w for t in texts for w in {t[i:i + 200] for i in range(len(t) - 199)})
    wanted = {}
    for k, t in enumerate(texts):
        gone = {i + j for i in range(len(t) - 199) if count[t[i:i + 200]] > 1 for j in range(200)}
        wanted[k] = "".join(c for i, c in enumerate(t) if i not in gone)
    groups, search = spark.sparkContext.accumulator(0), repeats._search

    def bounded(batches):
        for batch in batches:
            groups.add(int((batch.groupby("group").size() > 8).sum()))
            yield from search(iter([batch]))

    monkeypatch.setattr(repeats, "GROUP", 8)
    monkeypatch.setattr(repeats, "_search", bounded)
    rows = repeats.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in rows} == wanted
    assert groups.value == 0


def test_decoding_in_the_same_task_gives_the_same_text(odd, tokenizer):
    apart = bpe.decode(bpe.encode(odd, tokenizer), tokenizer)
    assert sorted(map(repr, bpe.encode(odd, tokenizer, decoded=True).collect())) == sorted(map(repr, apart.collect()))


def test_tokens_match_encoding_whole_texts(spark, odd, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    for r in bpe.decode(bpe.encode(odd.dropna(subset=["doc_id"]), tokenizer), tokenizer).collect():
        ids = whole.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, whole.decode(ids, skip_special_tokens=False))


def test_nearest_codes_match_brute_force(spark):
    rng = np.random.default_rng(8)
    bits = rng.random((300, 40)) > rng.random((6, 40))[rng.integers(0, 6, 300)]
    vectors = spark.createDataFrame([(i, (b * 2.0 - 1).tolist()) for i, b in enumerate(bits)] + [(300, None)],
                                    "vec_id long, embedding array<double>")
    codes = hamming.sign_codes(vectors)
    got = hamming.nearest_codes(codes, codes.filter("vec_id % 20 = 0"), 5).collect()
    for q in range(0, 300, 20):
        far = (bits != bits[q]).sum(1)
        wanted = [(int(far[i]), int(i)) for i in np.lexsort([np.arange(300), far]) if i != q][:5]
        assert sorted((r["distance"], r["vec_id"]) for r in got if r["query_id"] == q) == wanted


def test_personal_data_by_form_and_by_context(spark):
    # Made-up numbers and addresses. "account" is always followed by an identifier, "the" hardly ever.
    texts = [f"the account {4111111111111111 if i % 2 else 5500000000000004} of the day {i}" for i in range(4)]
    texts += [f"the account u{i}@x.example was the one" for i in range(8)] + ["the account AB-778812 is not the rest"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["base"], r["spans"]) for r in pii.personal_data(docs).collect()}
    assert all(len(found[i][0]) == 1 for i in range(12))
    assert not found[12][0] and [(s["start"], s["end"]) for s in found[12][1]] == [(12, 21)]


def context_values(spark, texts):
    """Values found only by context."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r["doc_id"]][s["start"]:s["end"]] for r in pii.personal_data(docs).collect()
            for s in r["spans"] if s not in r["base"]}


def test_context_reaches_over_punctuation_and_to_the_word_after(spark):
    # Made-up addresses and identifiers.
    texts = [f'account="u{i}@x.example" belongs' for i in range(8)]
    texts += ['account="AB-778812", closed', "id:AB-778813", "(CD-445566) belongs here"]
    assert context_values(spark, texts) == {"AB-778812", "CD-445566"}


def test_patterns_are_learnt_from_values_that_other_patterns_found(spark):
    # Made-up addresses and identifiers. "acct" never stands next to an address.
    texts = [f"account u{i}@x.example" for i in range(8)] + [f"account AB-77881{i}" for i in range(6)]
    texts += [f"acct AB-77881{i}" for i in range(6)] + ["acct ZZ-900001", "item ZZ-900002"]
    assert context_values(spark, texts) == {f"AB-77881{i}" for i in range(6)} | {"ZZ-900001"}


def test_words_that_only_name_identifiers_are_found_without_seeds(spark):
    # Made-up secrets. "token" only stands before them; "the" and "room" stand before numbers, or elsewhere too.
    secrets = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(8)] + ["a1" * 40]
    texts = [f'so token = "{s}" was the {100_000 + i} in room {200_000 + i}' for i, s in enumerate(secrets)]
    texts += [f"part K{i}-20345 of a part" for i in range(8)]
    # The word before these is too long to stand within reach as a whole; its end is no word of its own.
    texts += ["x" * 50 + f"id Q{i}-30345" for i in range(8)]
    assert context_values(spark, texts) == set(secrets)


def plain_spans(text):
    """Personal data by form, found with plain Python patterns."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    forms = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)}
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, (form, valid)) in enumerate(forms.items())
                  for m in re.finditer(form, text or "") if valid(m[0], re.sub("[^0-9]", "", m[0])))


def test_personal_data_by_form_matches_plain_patterns(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    made = ["1.2.3.4.5.6.7.8", "a@b.c@d.e", "+1-2-3 4567890123 +12", "4111 1111 1111 1111-4111111111111111", "é a@b.c 😀 9.9.9.9"]
    docs = docs.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(made)], docs.schema))
    want = Counter((r["doc_id"], tuple(plain_spans(r["text"]))) for r in docs.collect())
    got = Counter((r["doc_id"], tuple(map(tuple, r["base"]))) for r in pii.personal_data(docs).collect())
    assert got == want


def test_rule_statistics(spark):
    text = "a b c d e f g h\nx #\na b c d e f g h\nx #\n\n"
    row = spark.createDataFrame([(text,)], "text string").select(quality.rule_statistics(F.col("text")).alias("s")).first()["s"]
    words = re.findall(r"\S+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    assert tuple(row)[:5] == (len(words), len(words), 2, 2, len(inside))


def test_languages_and_toxic_words_are_learnt(spark):
    # Made-up words: each language has its own syllables, and toxic texts have a made-up insult.
    rng = np.random.default_rng(9)
    say = lambda syllables, n: " ".join("".join(rng.choice(syllables, 3)) for _ in range(n))
    kinds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"]}
    rows = [(i, say(kinds[k], 40) + (" grobian" if i % 5 == 0 else ""), k, i % 5 == 0)
            for i in range(400) for k in [list(kinds)[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic boolean")
    old, new = docs.filter("doc_id < 300"), docs.filter("doc_id >= 300")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(new, language.learn(old)).collect()}
    assert all(found[i] == k for i, _, k, _ in rows[300:])
    scores = {r["doc_id"]: r for r in toxicity.tag(new, toxicity.learn(old, old.select("doc_id", "toxic"))).collect()}
    assert all((scores[i]["score"] >= 0.7) == bad for i, _, _, bad in rows[300:])
    text = rows[300][1].encode()
    assert [text[s["start"]:s["end"]] for s in scores[300]["spans"]] == [b"grobian"]


def test_boilerplate_lines_go(spark):
    docs = spark.createDataFrame([(i, f"menu\nown {i}\n menu ", "a") for i in range(10)] + [(99, "menu\nx", "b")],
                                 "doc_id long, text string, source string")
    assert {r["text"] for r in lines.drop_boilerplate(docs).collect()} == {f"own {i}" for i in range(10)} | {"menu\nx"}


def test_copies_of_a_page_keep_their_own_lines(spark):
    texts = [f"menu\nown {i}" for i in range(20)] + ["menu\nfirst line\nsecond line"] * 10
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    left = Counter(r["text"] for r in lines.drop_boilerplate(docs).collect())
    assert left == Counter([f"own {i}" for i in range(20)] + ["first line\nsecond line"] * 10)


def test_near_copies_of_a_page_keep_the_lines_they_share(spark):
    # Each near copy has one line of its own, at a different place; half of them come from one more text.
    texts = [f"menu\nthe only line of page {i}" for i in range(70)]
    for i in range(60):
        page = [f"shared line {k} of text {i % 2}" for k in range(6)]
        page[i // 2 % 6] = f"changed line of copy {i}"
        texts.append("\n".join(["menu", *page]))
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    left = Counter(r["text"] for r in lines.drop_boilerplate(docs).collect())
    assert left == Counter(t.removeprefix("menu\n") for t in texts)


def test_lines_left_match_plain_counting(spark):
    rng = np.random.default_rng(4)
    common, rows = [f"common {k}" for k in range(8)], []
    for i in range(300):
        own = [f"line {k} that only page {i} has, long enough to be most of it" for k in range(4)]
        page = own + [c for k, c in enumerate(common) if rng.random() < 0.02 * (k + 1)] + [""]
        rows.append((i, "\n".join(rng.permutation(page)), [None, "a", "a", "b"][i % 4]))
    pages = Counter(source for *_, source in rows)
    seen = Counter((source, line) for _, text, source in rows for line in set(text.split("\n")) - {""})
    stays = lambda source, line: seen[source, line] < lines.MIN_PAGES or seen[source, line] <= lines.RATIO * pages[source]
    want = {i: "\n".join(x for x in text.split("\n") if stays(source, x)) for i, text, source in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["row"]["doc_id"]: r["text"] for r in lines.drop_boilerplate(docs).collect()} == want


def test_language_models_do_not_depend_on_partitions(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    some = docs.filter("doc_id % 10 = 0")
    scores = [sorted(map(repr, language.identify(some, language.learn(docs.repartition(n))).collect())) for n in (1, 7)]
    assert scores[0] == scores[1]


def test_quality_learns_from_every_document(spark):
    # texts made up for the test: every tenth is full of symbols and labelled bad
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 40), i -> concat(if(id % 10 = 0, '##', 'w'), i * (id + 3)))) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 > 0) AS quality")
    assert {f.rows for f in quality.fit(docs, labels)} == {400}
    kept = quality.judge(docs, labels).select("row.doc_id", "kept").collect()
    assert all(r.kept == (r.doc_id % 10 > 0) for r in kept)
