"""Encoders give the ids of the tokenizers library, and packing plans place every piece once."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staycost.llm.bpe import WordEndBpe
from staycost.llm.packing import ByteBpe, pack_lengths

# Made up for the test: white space of all kinds, contractions, special tokens and rare letters.
ODD = ["", " ", "a  b", "  lead", "trail  ", "A\nB \n c\t\td", "it's DON'T we'll 've", "<|endoftext|> x <|startoftext|>y",
       "İstanbul ΣΑΣ Σ", "é x", "a\x1cb \x1f c", "x　w", "\u0085", "日本語 １２３ ½", "a" * 300, "\r\n\r\n", "ﬁ ß"]


def _texts():
    draw = random.Random(1)
    return ODD + ["".join(draw.choice("ab'st  \n\t.,1É ß\x1cΣ<|>") for _ in range(draw.randrange(30))) for _ in range(500)]


@pytest.mark.parametrize("name, kind", [("word_bpe_49k.json", WordEndBpe), ("byte_bpe_50k.json", ByteBpe)])
def test_ids_equal_the_library(name, kind):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        vocabulary = file.read()
    library, coder = Tokenizer.from_str(vocabulary), kind(vocabulary)
    for text in _texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(coder.encode(text), np.int32).tolist() == ids, text
        if kind is WordEndBpe:
            decoded = coder.decode_batch(pa.array([ids], pa.list_(pa.int32())))[0].as_py()
            assert decoded == library.decode(ids, skip_special_tokens=False)


def test_plans_place_every_piece_without_overlap():
    draw = random.Random(2)
    for _ in range(200):
        capacity = draw.choice([1, 5, 16, 64])
        counts = {draw.randrange(1, capacity + 1): draw.randrange(1, 50) for _ in range(draw.randrange(0, 12))}
        numbers, sequences = {}, {}
        for place in pack_lengths(counts, capacity):
            numbers.setdefault(place.length, []).extend(range(place.first, place.first + place.count))
            for k in range(place.count):
                sequences.setdefault(place.sequence + k, []).append((place.offset, place.length))
        assert {length: sorted(found) for length, found in numbers.items()} == {n: list(range(c)) for n, c in counts.items()}
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity
