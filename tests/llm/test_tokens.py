import random
import struct
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import documents, odd_texts, words
from tokenizers import Tokenizer

from lotline.llm import packing, token_files
from lotline.llm.tokens import Encoder, tokenizer_json
from lotline.session import fresh_path

SPEC = tokenizer_json()
WHOLE = Tokenizer.from_str(SPEC)
ENCODER = Encoder(SPEC, remember=50)


def ids_of(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def unpack(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["word", "Word", "don't", "'s", " ", "  ", "\n", "\t", ".", ",.", "12",
                                 "é", " ", "\x1c", "\0", "漢", "!?", "²", "<|endoftext|>", "<|endof"]), max_size=12))
def test_chunks_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    assert unpack(ENCODER(text)) == ids_of(text)


def test_odd_texts_give_the_ids_of_the_whole_text():
    for text in odd_texts():
        assert unpack(ENCODER(text)) == ids_of(text)


def test_token_files_round_trip_in_order(spark):
    texts = odd_texts() + odd_texts()[:9]
    docs = documents(spark, texts).repartition(5)
    folder = fresh_path(spark, "test-tokens")
    index = token_files.write_token_files(docs, folder, SPEC)
    whole = token_files.read_token_files(folder, token_files.with_starts(index))
    got = {r.doc_id: r for r in whole.collect()}
    start = 0
    for i, text in enumerate(texts):
        assert unpack(got[i].ids) == [*ids_of(text), 0]
        assert got[i].start == start
        start += got[i].n_tokens
    shuffled = token_files.read_token_files(folder, index.orderBy(F.rand(1)))
    assert {r.doc_id: r.ids for r in shuffled.collect()} == {i: r.ids for i, r in got.items()}


def test_token_files_of_an_empty_table_and_of_null_ids(spark):
    none = documents(spark, ["a"]).where("false")
    folder = fresh_path(spark, "test-tokens")
    index = token_files.write_token_files(none, folder, SPEC)
    assert token_files.read_token_files(folder, token_files.with_starts(index)).count() == 0
    rows = spark.createDataFrame([(None, "x"), (3, "y"), (None, None), (3, "y")],
                                 "doc_id long, text string")
    folder = fresh_path(spark, "test-tokens")
    index = token_files.write_token_files(rows, folder, SPEC)
    whole = token_files.read_token_files(folder, token_files.with_starts(index)).collect()
    assert sorted((r.start, r.doc_id) for r in whole)[2:] == [(3, 3), (5, 3)]


@pytest.mark.parametrize("at", [0, 9, 14, -1])
def test_a_damaged_record_is_refused(at):
    record = bytearray(token_files.frame(b"payload"))
    assert token_files.unframe(bytes(record)) == b"payload"
    record[at] ^= 1
    with pytest.raises(ValueError):
        token_files.unframe(bytes(record))
    with pytest.raises(ValueError):
        token_files.unframe(bytes(record[:6]))


def check_packing(pieces, texts, length):
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts):
        parts = sorted(by_document.pop(i), key=lambda p: p.start)
        assert unpack(b"".join(p.ids for p in parts)) == [*ids_of(text), 0]
        assert [p.start for p in parts] == [sum(len(q.ids) // 4 for q in parts[:k])
                                            for k in range(len(parts))]
        assert {p.doc_tokens for p in parts} == {len(ids_of(text)) + 1}
    assert not by_document
    short = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.ids
            at += len(p.ids) // 4
        assert at == length or at < length and at & (at - 1) == 0
        short += at < length
    return short


@pytest.mark.parametrize("length, windows", [(64, 1), (64, 4), (1024, 64)])
def test_packing_keeps_every_id_once_without_padding(spark, length, windows):
    rng = random.Random(length + windows)
    texts = odd_texts() + [" ".join(words(rng, rng.randint(0, 60))) for _ in range(150)]
    docs = documents(spark, texts).repartition(3)
    pieces = packing.pack_documents(docs, SPEC, length, windows).collect()
    assert check_packing(pieces, texts, length) <= 3 * length.bit_length()


def test_packing_of_an_empty_table(spark):
    assert packing.pack_documents(documents(spark, ["a"]).where("false"), SPEC).count() == 0


def test_documents_that_fit_stay_whole_while_windows_are_open():
    packer, out = packing.Packer(8, 4), []
    for name, size in (("a", 5), ("b", 6), ("c", 3), ("d", 2)):  # c fills a, d fills b
        out += packer.add(name, bytes(4 * size))
    assert [[p[0] for p in s] for s in out] == [["a", "c"], ["b", "d"]]
    assert list(packer.close()) == []


def test_checksums_in_results_are_plain_crc32(spark):
    ids = bytes([1, 0, 0, 0])
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(ids)
