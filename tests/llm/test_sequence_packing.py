"""Packing: ids survive whole, and windows fill as piece-by-piece best fit fills them.  Texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.sequence_packing import (
    WordEncoder,
    best_fit_decreasing,
    pack,
    tokenize_pieces,
)

TEXTS = ["", "One two  three", "a \n b\n\n c   d", "tab\t x", " lead and trail ", "<|endoftext|> it's",
         "é  ö 12,5 -- x", "\n \n", "word " * 3000, "don't  \n stop", "x", "mixed\n line\n breaks"]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    found = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_words_encode_as_whole_texts_do(tokenizer, tokenizer_dir):
    draw, encoder = random.Random(1), WordEncoder(
        os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    drawn = ["".join(draw.choices(" \n\tab.'sé1 ", k=30)) for _ in range(2000)]
    for text in TEXTS + drawn:
        got = np.frombuffer(encoder.ids(text), "<u4").tolist()
        assert got == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def one_by_one(lengths, window):
    """Capacities left after placing pieces one at a time, longest first."""
    left = []
    for length in sorted((n for n, count in lengths.items() for _ in range(count)), reverse=True):
        fitting = [i for i, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting, key=left.__getitem__)] -= length
        else:
            left.append(window - length)
    return sorted(left)


def test_groups_are_placed_as_single_pieces_would_be():
    draw = random.Random(2)
    for _ in range(200):
        window = draw.choice([7, 16, 50])
        lengths = {draw.randint(1, window): draw.randint(1, 9) for _ in range(draw.randint(1, 12))}
        used, seen = {}, {length: 0 for length in lengths}
        for length, first, last, each, start, offset in best_fit_decreasing(lengths, window):
            assert first == seen[length]
            seen[length] = last + 1
            for rank in range(first, last + 1):
                at = offset + (rank - first) % each * length
                name = start + (rank - first) // each
                assert used.get(name, 0) == at
                used[name] = at + length
        assert seen == lengths
        assert sorted(window - size for size in used.values()) == one_by_one(lengths, window)


def test_every_id_lies_in_one_piece(spark, tokenizer):
    rows = list(enumerate(TEXTS)) + [(50, None), (None, "no id"), (1, TEXTS[1]), (1, TEXTS[1])]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    packed = pack(tokenize_pieces(df, window=64), window=64).toPandas()
    expected = {}
    for doc_id, text in rows:
        expected[doc_id if doc_id is not None else -1] = tokenizer.encode(
            text or "", add_special_tokens=False).ids + [0]
    for doc_id, parts in packed.fillna({"doc_id": -1}).drop_duplicates(
            ["doc_id", "start"]).groupby("doc_id"):
        ids = b"".join(parts.sort_values("start")["ids"].map(bytes))
        assert np.frombuffer(ids, "<u4").tolist() == expected[int(doc_id)]
        assert (parts["doc_tokens"] == len(expected[int(doc_id)])).all()
    assert (packed["ids"].map(lambda ids: zlib.crc32(bytes(ids))) == packed["ids_crc32"]).all()
    assert len(packed) == sum(-(-len(expected[-1 if i is None else i]) // 64) for i, _ in rows)
    for _, parts in packed.sort_values("offset").groupby("sequence_id"):
        assert (parts["length"].cumsum() - parts["length"]).tolist() == parts["offset"].tolist()
        assert parts["length"].sum() <= 64
    assert pack(tokenize_pieces(df.limit(0))).count() == 0
