"""Per-document jobs against the tokenizer libraries, plain Python rules and
held-out accuracy."""

import hashlib
import os
import random
import re
from collections import Counter
from time import process_time
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from mailstats.llm import compression, language, quality, range_coder, token_counts, token_files, transducer, units
from mailstats.llm.units import tokenizer_file

ODD = ["", None, " ", "a", "\n\n  x\t", "<|endoftext|> a<|endoftext|>", "it's 'we'll  　\xa0 ok", "é" * 3000,
       "a" * 9000, "-=" * 4000, "abcabc" * 900, "word " * 70, "1 22 333\r\n 4444", "日本語のテキスト。", "x\x1cy\x85z"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    letters = "aabeinost  \n.,'0é-"
    return ODD + ["".join(rnd.choice(letters) for _ in range(rnd.randint(0, 300))) for _ in range(200)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_codec_is_the_library(docs, texts, library):
    got = {r.doc_id: r for r in transducer.encoded_digests(docs, tokenizer_file()).collect()}
    for i, text in enumerate(texts):
        ids = ids_of(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert all(r.round_trip for r in transducer.encode_texts(docs, tokenizer_file()).collect())


def test_short_pre_tokens_are_streamed_too(monkeypatch):
    with open(tokenizer_file(), "rb") as file:
        codec = transducer.Codec(file.read())
    seen, stream = [], codec.transducer.stream
    monkeypatch.setattr(codec.transducer, "stream", lambda data: seen.append(data) or stream(data))
    assert "".join(codec.decode(codec.encode("two words"))) == "two words"
    assert sorted(seen) == [b" words", b"two"]


def test_long_pre_tokens_are_emitted_before_their_end():
    with open(tokenizer_file(), "rb") as file:
        codec = transducer.Codec(file.read())
    read = 0

    class Counted(bytes):
        def __getitem__(self, at):
            nonlocal read
            read = max(read, at.stop)
            return bytes.__getitem__(self, at)

    stream = codec.transducer.stream(Counted(b"ab" * 20_000))
    next(stream)
    assert read <= 5 * codec.transducer.lookahead


def test_counts_are_the_library(docs, texts, library):
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.token_counts(docs, tokenizer_file(), limit=40).collect()}
    for i, text in enumerate(texts):
        n = len(ids_of(library, text))
        assert got[i] == (len((text or "").encode()), n, n > 40)


def test_units_of_columns_are_the_library(library, monkeypatch):
    # Made-up texts of characters that pre-tokens treat differently, also cut
    # into windows much smaller than a text.
    rnd = random.Random(3)
    letters = ["a", "B", "é", "×", "÷", "ж", "ª", "本", "“", "²", "1", ".", "-", "'", "'s", " ", " ", "\n", "\t", "\x1c",
               "\x85", "\xa0", "\u2009", "\u3000", "<|endoftext|>", "<|endof", "text|>", "word "]
    texts = ["".join(rnd.choices(letters, k=rnd.randint(0, 12))) for _ in range(20_000)] + [None, "ab cd " * 50, ""]
    wanted = [e.ids for e in library.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    with open(tokenizer_file(), "rb") as file:
        model = file.read()
    for window in (units.WINDOW_BYTES, 40):
        monkeypatch.setattr(units, "WINDOW_BYTES", window)
        column = pa.array(["skipped", *texts]).slice(1)
        assert token_counts.count_pieces(model, True)(column).tolist() == list(map(len, wanted))
        got = [np.frombuffer(b"".join(parts), "<u4").tolist() for parts in transducer.Codec(model).each(column)]
        assert got == wanted


def test_each_distinct_word_is_encoded_once():
    seen = []
    count = units.Units({}, lambda new: seen.extend(new) or [1] * len(new)).sums
    assert count(pa.array(["one two, two", "two. one two"])).tolist() == [4, 4]
    assert count(pa.array([" two two"])).tolist() == [2]
    assert sorted(seen) == [" one", " two", ",", ".", "one", "two"]


def test_words_at_hand_stay_known_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(units, "MEMO_UNITS", 2)
    seen = []
    count = units.Units({}, lambda new: seen.extend(new) or [1] * len(new)).sums
    for _ in range(3):
        assert count(pa.array(["one two three"])).tolist() == [3]
    assert sorted(seen) == [" three", " two", "one"]


def test_a_worker_keeps_its_tokenizer_between_tasks():
    with open(tokenizer_file(), "rb") as file:
        model = file.read()
    assert token_files.column_ids(model) is token_files.column_ids(bytes(bytearray(model)))


def test_counts_of_other_vocabularies(docs, texts):
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    words = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for name, count in (("piece_bpe_32k.model", lambda t: len(pieces.encode(t))),
                        ("word_bpe_49k.json", lambda t: len(ids_of(words, t)))):
        got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, tokenizer_file(name)).collect()}
        assert got == {i: count(t or "") for i, t in enumerate(texts)}


def test_token_files_round_trip(spark, docs, texts, library, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 3000)
    extra = spark.createDataFrame([(None, "no id", 0), (4, "again", 0)], "doc_id long, text string, n_tokens int")
    token_files.write_token_files(docs.unionByName(extra), f"{scratch}/ids", tokenizer_file())
    rows = sorted([*enumerate(texts), (4, "again"), (None, "no id")],
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start, wanted = 0, []
    for i, text in rows:
        ids = ids_of(library, text) + [0]
        wanted.append((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.index(spark, f"{scratch}/ids").collect()), key=lambda r: r[1]) == wanted


def test_damaged_blocks_are_noticed():
    ids = np.arange(9000, dtype=np.uint32) % 700
    data = range_coder.write_segment([(1, 9000)], ids, 20)
    docs, back = range_coder.read_segment(data)
    assert docs == [(1, 9000)] and (back == ids).all() and len(data) < 2 * len(ids)
    with pytest.raises(ValueError):
        range_coder.read_segment(data[:-600] + bytes(600))


def test_blocks_of_any_size_and_ids_are_read_back():
    random = np.random.default_rng(5)
    for size in (0, 1, 511, 513, 5000):
        for bits in (1, 16, 20):
            ids = random.integers(0, 1 << bits, size).astype(np.uint32)
            assert (range_coder.read_segment(range_coder.write_segment([(None, size)], ids, bits))[1] == ids).all()


def test_a_million_ids_take_seconds():
    ids = np.minimum(np.random.default_rng(5).zipf(1.3, 1_000_000), 50_000).astype(np.uint32)
    began = process_time()
    data = range_coder.write_segment([(1, len(ids))], ids, 16)
    assert (range_coder.read_segment(data)[1] == ids).all()
    assert process_time() - began < 4
    # No order to find: what remains is how often each id comes.
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(data) < 1.15 * len(ids) * -(share * np.log2(share)).sum()


def test_compression_counts(docs, texts):
    got = {r.doc_id: r for r in compression.compression_rules(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(got[i])[:7] == (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                     len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and got[i].kept)


def test_compression_bands(spark):
    rnd = random.Random(4)
    syllables = ["ta", "ro", "mi", "ken", "sol", "ve", "dun", "ila", "por", "est"]
    prose = " ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 4))) for _ in range(900))
    noise = " ".join("".join(chr(rnd.randint(33, 0x2FF)) for _ in range(7)) for _ in range(900))
    same = " ".join(f"line {i % 3} of {i}" + " filler" * 6 for i in range(900))
    rows = compression.compression_rules(spark.createDataFrame(
        [(1, prose), (2, noise), (3, same)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in rows} == {1: True, 2: False, 3: False}


def test_language_on_held_out_documents(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    rows = language.identify_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "en"), (2, "12 !?", "en"), (3, "the cat and the dog", "en"), (4, "der Hund und die Katze", "de"),
         (None, "die Katze", None), (6, "the dogs", None), (7, "the cat and the dog", "en")],
        "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs)).collect()}
    assert got == {1: "und", 2: "und", 3: "en", 4: "de", None: "de", 6: "en", 7: "en"}
    nothing = language.identify_held_out(docs.withColumn("lang", docs.lang.substr(9, 0)).where("false"))
    assert nothing.count() == 0


def test_quality_against_labels(spark, small_tables):
    docs = spark.read.parquet(os.path.join(small_tables, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(small_tables, "labels.parquet"))
    rows = quality.judge(docs).join(labels, "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in rows]) > 0.95
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (3, " \n", 3.0)], "doc_id long, text string, score double")
    assert {tuple(r) for r in quality.judge(docs).collect()} == {(i, 0.0, False) for i in (1, 2, 3)}
    assert quality.keep_good(docs.where("false")).count() == 0


def test_reliabilities_find_the_careless_rule():
    rnd = np.random.default_rng(3)
    good = rnd.random(20_000) < 0.8
    right = np.stack([rnd.random(20_000) < p for p in (0.97, 0.95, 0.96, 0.6)], axis=1)
    votes, counts = np.unique(np.where(right, good[:, None], ~good[:, None]).astype(int), axis=0, return_counts=True)
    rates, share = quality.reliabilities(votes, counts.astype(float))
    assert abs(share - 0.8) < 0.03
    assert np.abs(rates[1] - [0.97, 0.95, 0.96, 0.6]).max() < 0.04


def test_texts_without_a_letter_have_no_language():
    from mailstats.llm.language import Scorer

    scorer = Scorer({"en": {"the": 9, "tea": 3}, "fr": {"le": 9, "thé": 3}})
    assert [scorer.score(t)[0] for t in ("1½ ²", "12 _ !", "", None, "the ½", "le thé")] == ["und"] * 4 + ["en", "fr"]


def test_compression_limits_reject_bad_documents_and_keep_good_ones(spark, data_dir):
    """Among documents that pass the basic rule, most that reviewers called
    bad go, and of the good ones less than one in a hundred."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = compression.compression_rules(docs).where("not base_failed").join(labels, "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.5 and kept[1] > 0.99


def test_compression_limits_ignore_copies_and_empty_tables(spark):
    assert compression.compression_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(i, "one text of fifty different words " + " ".join(f"w{k}" for k in range(50))) for i in range(500)]
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    assert compression.corpus_limits(copies) == {}
    assert compression.compression_rules(copies).where("kept").count() == 500
