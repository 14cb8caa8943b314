"""Byte-pair encoding of texts with a vocabulary of word ends, and decoding.

Merges of a word are found with a priority queue of merge ranks over a doubly linked list of
symbols: the lowest rank comes first, then the leftmost pair, and entries whose symbols have
changed meanwhile are skipped. Decoding concatenates vocabulary strings.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from staycost.llm.word_cache import WordCache

#: White space as the vocabulary's splitting pattern understands it (Unicode White_Space).
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
_WORDS = regex.compile(rf"[^{WHITE_SPACE}]+")
#: Python's str.split() also splits at these; the vocabulary does not.
_NOT_SPACE = regex.compile(r"[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters from U+0100 on.
    """
    letters, spare = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters


class WordEndBpe:
    """Encoder and decoder for a lower-casing vocabulary whose words end in ``</w>``.

    ``vocabulary`` is the JSON text of a tokenizer file. Special tokens found in a text are
    encoded as such. White space is not encoded.
    """

    def __init__(self, vocabulary: str):
        read = json.loads(vocabulary)
        self._ids: dict[str, int] = read["model"]["vocab"]
        self._end: str = read["model"]["end_of_word_suffix"]
        self._ranks, self._merged = {}, []
        for rank, pair in enumerate(read["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._ranks[self._ids[left] << 32 | self._ids[right]] = rank
            self._merged.append(self._ids[left + right])
        self._special = {token["content"]: token["id"] for token in read["added_tokens"]}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        strings = {number: string for string, number in (self._ids | self._special).items()}
        self._strings = pa.array([strings.get(i, "") for i in range(max(strings) + 1)], pa.string())
        letters = byte_letters()
        self._byte_ids = [self._ids[letter] for letter in letters]
        self._last_ids = [self._ids[letter + self._end] for letter in letters]
        self._words = WordCache(self._encode_word)
        self._pieces = WordCache(self._encode_piece)

    def merge(self, symbols: list[int]) -> list[int]:
        """Join neighbouring symbols, lowest rank first, until no pair has a rank."""
        rank_of, merged, size = self._ranks.get, self._merged, len(symbols)
        symbols = list(symbols)
        following, before = list(range(1, size + 1)), list(range(-1, size - 1))
        current = [rank_of(left << 32 | right) for left, right in zip(symbols, symbols[1:])]
        current.append(None)  # rank of the pair that begins at each symbol
        queue = [rank << 32 | at for at, rank in enumerate(current) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            if current[at] != rank:
                continue  # stale: one of the two symbols has been merged since
            gone = following[at]
            symbols[at], symbols[gone], current[gone] = merged[rank], -1, None
            following[at] = after = following[gone]
            if after < size:
                before[after] = at
                current[at] = rank = rank_of(symbols[at] << 32 | symbols[after])
                if rank is not None:
                    heappush(queue, rank << 32 | at)
            else:
                current[at] = None
            first = before[at]
            if first >= 0:
                current[first] = rank = rank_of(symbols[first] << 32 | symbols[at])
                if rank is not None:
                    heappush(queue, rank << 32 | first)
        return [symbol for symbol in symbols if symbol >= 0]

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        symbols = [self._byte_ids[byte] for byte in data[:-1]]
        symbols.append(self._last_ids[data[-1]])
        return array("i", self.merge(symbols)).tobytes()

    def _encode_word(self, word: str) -> bytes:
        out = []
        for part in self._split_special.split(word) if "<|" in word else (word,):
            if part in self._special:
                out.append(np.int32(self._special[part]).tobytes())
            elif part:
                if not part.isascii():
                    # Capital sigma is lowered letter by letter, without the form for word ends.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                out += map(self._pieces.__getitem__, _PIECES.findall(part.lower()))
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Token ids as consecutive 32-bit integers."""
        words = _WORDS.findall(text) if _NOT_SPACE.search(text) else text.split()
        return b"".join(map(self._words.__getitem__, words))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        ids = [self.encode(text.as_py() or "") for text in texts]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Vocabulary strings joined by single spaces; word ends keep their mark."""
        strings = self._strings.take(ids.flatten())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.cumsum([0, *lengths]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), " ")


@lru_cache(maxsize=1)
def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> WordEndBpe:
    return WordEndBpe(vocabulary)


def encode_texts(text: Column, vocabulary_file: str) -> Column:
    """Token ids (array of int) of a text column and the text they decode to, as a struct ``ids, decoded``.

    A null text has no ids. Special tokens stay in the decoded text. ``vocabulary_file`` is read on the
    driver and travels with the tasks.
    """
    vocabulary = _read(vocabulary_file)

    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        ids = coder.encode_batch(texts)
        return pa.StructArray.from_arrays([ids, coder.decode_batch(ids)], names=["ids", "decoded"])

    return F.arrow_udf(encode, "ids array<int>, decoded string")(text)


def decode_ids(ids: Column, vocabulary_file: str) -> Column:
    """Text of a column of token ids; special tokens stay, null and no ids give an empty text."""
    vocabulary = _read(vocabulary_file)

    def decode(batch: pa.Array) -> pa.Array:
        return _coder(vocabulary).decode_batch(batch)

    return F.arrow_udf(decode, "string")(ids)
