"""Token files: exact round trips against the tokenizer itself, on texts made up for the test."""

import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_files

WORD_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("size", [0, 1, 59, 255, 256, 257, 5000])
@pytest.mark.parametrize("bits", [0, 1, 9, 16, 40, 64])
def test_packing_is_exact_and_blocks_stand_alone(size, bits):
    draw = random.Random(size + bits)
    values = np.array([draw.getrandbits(draw.choice([bits, bits // 2])) if bits else 0 for _ in range(size)], np.uint64)
    words, offsets, escapes = token_files.pack(values)
    assert (token_files.unpack(words, offsets, escapes, size) == values).all()
    assert len(words) <= size and (len(escapes) > 0) == bool((values >= 2**60).any())
    for b in range(len(offsets) - 1):
        part = words[int(offsets[b]):int(offsets[b + 1])]
        alone = token_files.unpack(part, np.array([0, len(part)], np.uint64), escapes, min(256, size - 256 * b))
        assert (alone == values[256 * b:256 * b + 256]).all()


def test_words_looked_up_give_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(WORD_BPE)
    tokenizer.encode_special_tokens = True
    encode = token_files.Encoder(tokenizer.to_str(), by_word=True)
    draw = random.Random(3)
    pieces = ["It's", "don't", "DON'T", "é", "é", "́", "İ", "Σ", "ΑΣ", "ß", "12", "a1b", "...", "<|endoftext|>", "'s", "'", "漢字", "😀", " ", " ", "\x85", "\x1c", "\0",
              " ", "\t", "\n", "\x0b", "\x0c", "\r", " ", " ", "‍", "ﬁ", "K"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(30))) for _ in range(2000)]
    ids, lengths = encode(pa.array(texts))
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("file, by_word", [(WORD_BPE, True), (BYTE_BPE, False)])
def test_files_hold_every_document_in_order(spark, tmp_path, monkeypatch, file, by_word):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 40)
    texts = ["Alpha beta", None, "", "same  text", "same  text", "long word " * 3000, "<|endoftext|> stays text", "Ünï ❤ 7"]
    rows = [(50 - 3 * i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y"), (29, "twice", "a"), (29, "twice", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, file, by_word=by_word)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda k: -1 if k is None else k)
    tokenizer, start = Tokenizer.from_file(file), 0
    tokenizer.encode_special_tokens = True
    want = {}
    for k, t, _ in rows:
        want.setdefault(k, []).append(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])
    for r in got:
        assert r.ids in want[r.doc_id]
        want[r.doc_id].remove(r.ids)
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), crc32(np.array(r.ids, "<u4").tobytes()))
        start += r.n_tokens


def test_no_documents_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), WORD_BPE)
    assert token_files.read_token_files(spark, str(tmp_path / "tokens"), with_ids=False).count() == 0
