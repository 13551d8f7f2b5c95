import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salecast.llm import tokens
from salecast.llm.packing import pack_documents, plan_sequences
from salecast.llm.tokens import WordTokenizer, tokenizer_json

SCHEMA = "doc_id long, text string, piece int, length string"
TEXTS = [None, "", " ", "  ", "a", "a\n", " a \n b", "two  spaces", "tab\t x", "nbsp  y", "don't we'll",
         "<|endoftext|> is text", "ünï çode — ok", "word " * 5000, "x" * 9000, "\n\n  \n", "end ", "1234 5678",
         "  wide", "a\x85 b", "日本語 テキスト"] + [f"some text number {i} " * (i % 40) for i in range(300)]


def test_every_token_has_one_place(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = pack_documents(spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(TEXTS)], SCHEMA),
                          tokenizer_json(), capacity=256).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert len(pieces) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in own[1:])
        at = 0
        for r in own:
            assert r.start == at
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes()), repr(text)
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / 256 + 1


def test_tokens_take_little_memory():
    tokenizer = WordTokenizer(tokenizer_json())
    texts = pa.array(["internationalisation0123456789 " * 1000] * 50)
    tokenizer.encode_all(texts)  # learns the words
    tracemalloc.start()
    try:
        ids, _ = tokenizer.encode_all(texts)
        assert tracemalloc.get_traced_memory()[1] < 14 * len(ids)
    finally:
        tracemalloc.stop()


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 20)
    tokenizer, plain = tokens.WordTokenizer(tokenizer_json()), Tokenizer.from_str(tokenizer_json())
    for batch in range(9):
        texts = ["so often " + " often".join(f" rare{batch}x{n}" for n in range(15)), "so  often ", "", "often"]
        ids, bounds = tokenizer.encode_all(pa.array(texts))
        for text, a, b in zip(texts, bounds, bounds[1:]):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert tokenizer.numbers["often"] <= 1 and len(tokenizer.numbers) < 40


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_json()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_document_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(6.5 - seed, 1, 20_000 * 10 ** (seed % 2)).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    used = np.zeros(2049, int)
    plan = plan_sequences(counts)
    for times, members in plan:
        assert times > 0 and sum(members) <= 2048
        np.add.at(used, members, times)
    assert (used == counts).all()
    assert sum(t for t, _ in plan) <= 1.003 * lengths.sum() / 2048 + 1
