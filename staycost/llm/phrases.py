"""Phrases whose words stand together more often than their parts would suggest.

Words are counted first, then pairs of frequent words, then frequent pairs with the word behind them,
and so on: a phrase is a pair of a shorter phrase and a word, and can only be frequent if both
phrases it holds are. The most frequent phrases and words have their rank as a number, which
divides all pairs into square tiles. A task counts the pairs of a full tile by direct address, in an array with a cell
for each pair, and sorts those of sparse tiles and rarer words. Spark adds up the counts of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycost.llm.stored import store
from staycost.llm.words import find_words, fold_case, hash_words, mix, text_chunks

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x09, 0x20]] = True

#: Words or phrases that have a rank, and the ranks on one side of a tile.
RANKS, TILE = 1 << 16, 1 << 10
#: A tile with fewer pairs than this is sorted instead of counted by direct address.
_DENSE = TILE * TILE // 32
#: Pairs that a task gathers before it counts them, and different words it holds.
_PAIRS, _WORDS = 1 << 20, 1 << 18
#: The table that tells frequent phrases from most others has no more bits than this.
_MOST_BITS = 1 << 28


class Frequent(NamedTuple):
    """Frequent phrases of one length, in bounded memory: a bit for each id, and the ids that have a rank."""

    bits: np.ndarray
    ranked: np.ndarray  # ids, ascending
    ranks: np.ndarray

    def may_hold(self, ids: np.ndarray) -> np.ndarray:
        """False only for ids that are not frequent."""
        at = ids & (8 * len(self.bits) - 1)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0

    def rank(self, ids: np.ndarray) -> np.ndarray:
        """The rank of each id, -1 for those without one."""
        if not len(self.ranked):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.ranked, ids), len(self.ranked) - 1)
        return np.where(self.ranked[at] == ids, self.ranks[at], -1)


def phrase_id(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The 63-bit id of the phrase that a phrase and the word behind it make."""
    return (mix(left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(right.astype(np.uint64))) >> np.uint64(1)).astype(np.int64)


class _Chunk(NamedTuple):
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    language: np.ndarray  # of each word, as an index
    ids: np.ndarray  # of each word; equal words of two languages have different ids
    piece: np.ndarray  # words with equal numbers stand in one piece of text


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[_Chunk, list[str]]]:
    """The words of a batch of ``text, language``, and its languages."""
    coded = batch.column(1).dictionary_encode()
    languages, of_text = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)
    seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in languages], dtype=np.uint64)
    for first, text, bounds in text_chunks(batch.column(0)):
        text = fold_case(text)
        starts, ends = find_words(text, bounds, _GAPS)
        # A piece ends at each break and at each text's end.
        breaks = np.zeros(len(text) + 1, dtype=np.int64)
        breaks[:-1] = _BREAKS[text]
        document = np.searchsorted(bounds, starts, side="right") - 1
        language = of_text[first + document]
        ids = (mix(hash_words(text, starts, ends) ^ seeds[language]) >> np.uint64(1)).astype(np.int64)
        yield _Chunk(text, starts, ends, language, ids, np.cumsum(breaks)[starts] + document), languages


def count_words(texts: DataFrame) -> DataFrame:
    """``id, language, word, n`` of every word of ``texts`` (columns ``text, language``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for chunk, languages in _chunks(batch):
                ids, first, counts = np.unique(chunk.ids, return_index=True, return_counts=True)
                data = chunk.text.tobytes()
                spans = zip(ids.tolist(), counts.tolist(), chunk.starts[first].tolist(), chunk.ends[first].tolist(),
                            chunk.language[first].tolist())
                for number, n, start, end, language in spans:
                    if number in held:
                        held[number][0] += n
                    else:
                        held[number] = [n, languages[language], data[start:end].decode()]
                if len(held) > _WORDS:
                    yield _word_rows(held)
                    held = {}
        if held:
            yield _word_rows(held)

    counted = texts.mapInArrow(count, "id long, language string, word string, n long")
    return counted.groupBy("id", "language", "word").agg(F.sum("n").alias("n"))


def _word_rows(held: dict[int, list]) -> pa.RecordBatch:
    counts, languages, words = zip(*held.values())
    return pa.RecordBatch.from_arrays(
        [pa.array(held.keys(), pa.int64()), pa.array(languages), pa.array(words), pa.array(counts, pa.int64())],
        names=["id", "language", "word", "n"])


def frequent_phrases(phrases: DataFrame) -> Frequent:
    """Gather the table for ``phrases`` (columns ``id, n``); its size has a fixed limit."""
    size = 1 << 16
    while size < min(16 * phrases.count(), _MOST_BITS):
        size *= 2
    # The lowest bits choose the bit, as in may_hold.
    at = F.col("id").bitwiseAND(size - 1)
    words = (phrases.select(F.shiftright(at, 5).alias("word"), F.pow(F.lit(2), at.bitwiseAND(31)).cast("long").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    table = np.zeros(size // 32, dtype="<u4")
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype("<u4")
    top = phrases.orderBy(F.desc("n"), "id").select("id").limit(RANKS).toPandas()["id"].to_numpy(np.int64)
    order = np.argsort(top)
    return Frequent(table.view(np.uint8), top[order], order)


def count_pairs(left: np.ndarray, right: np.ndarray, lefts: Frequent, rights: Frequent) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of ids and how often each occurs."""
    first, second = lefts.rank(left), rights.rank(right)
    ranked = (first >= 0) & (second >= 0)
    found = []
    if ranked.any():
        first, second = first[ranked], second[ranked]
        side = RANKS // TILE
        tile = (first // TILE * side + second // TILE).astype(np.uint16)
        order = np.argsort(tile, kind="stable")
        cell = (first * RANKS + second)[order]
        bounds = np.searchsorted(tile[order], np.arange(side * side + 1))
        dense = np.flatnonzero(np.diff(bounds) >= _DENSE)
        sparse = np.ones(len(cell), dtype=bool)
        cells, counts = [], []
        for number in dense.tolist():
            own = slice(bounds[number], bounds[number + 1])
            sparse[own] = False
            inside = cell[own] // RANKS % TILE * TILE + cell[own] % TILE
            total = np.bincount(inside, minlength=TILE * TILE)
            used = np.flatnonzero(total)
            cells.append((number // side * TILE + used // TILE) * RANKS + number % side * TILE + used % TILE)
            counts.append(total[used])
        rest = np.unique(cell[sparse], return_counts=True)
        cell, n = np.concatenate([*cells, rest[0]]), np.concatenate([*counts, rest[1]])
        found.append((_ids_by_rank(lefts)[cell // RANKS], _ids_by_rank(rights)[cell % RANKS], n))
    left, right = left[~ranked], right[~ranked]
    if len(left):
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
        found.append((left[new], right[new], np.diff([*new, len(left)])))
    return tuple(map(np.concatenate, zip(*found)))


def _ids_by_rank(phrases: Frequent) -> np.ndarray:
    ids = np.empty(len(phrases.ranked), dtype=np.int64)
    ids[phrases.ranks] = phrases.ranked
    return ids


def count_longer(texts: DataFrame, known: list[Frequent]) -> DataFrame:
    """``left, right, n`` of phrases one word longer than the longest in ``known``, which lists words first.

    Every phrase is counted whose two shorter phrases are frequent, and some others.
    """

    def pairs(chunk: _Chunk) -> tuple[np.ndarray, np.ndarray]:
        left, valid = chunk.ids, known[0].may_hold(chunk.ids)
        for length, phrases in enumerate(known, 1):
            # ``left`` holds the phrase of ``length`` words at each word; both of those in a longer one must be frequent.
            last = chunk.ids[length:]
            together = valid[:-1] & valid[1:] & (chunk.piece[: len(last)] == chunk.piece[length:])
            if length == len(known):
                return left[:-1][together], last[together]
            left = phrase_id(left[:-1], last)
            valid = together & known[length].may_hold(left)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for chunk, _ in _chunks(batch):
                if len(chunk.ids) > len(known):
                    held.append(pairs(chunk))
                    size += len(held[-1][0])
                if size >= _PAIRS:
                    yield rows(held)
                    held, size = [], 0
        if size:
            yield rows(held)

    def rows(held: list) -> pa.RecordBatch:
        left, right = map(np.concatenate, zip(*held))
        return pa.RecordBatch.from_arrays([pa.array(column) for column in count_pairs(left, right, known[-1], known[0])],
                                          names=["left", "right", "n"])

    counted = texts.mapInArrow(count, "left long, right long, n long")
    return counted.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _identified(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(phrase_id(left.to_numpy(), right.to_numpy()))


def collocations(documents: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = 30,
                 longest: int = 4, inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of each language.

    A-Z is lowered and a text cut into pieces at ``.,;:!?`` and line ends; words are what spaces and tabs leave. A candidate
    has 2 to ``longest`` words and occurs ``least`` times or more. Cut in two, it scores 2,000,000 * a / (l + r), rounded down,
    from its own count and those of its parts; its weakest cut counts, the first of equal ones. Candidates are left out if they lie
    in a longer one that occurs ``inside_percent`` % as often or more.

    Returns the best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all words of
    the language. Ties go to the more frequent phrase, then to the first by bytes. A null language is read
    as ``und``; null and empty texts have no words. Repeated rows count again; other columns are ignored. Words and phrases are told
    apart by 63-bit hashes while pairs are counted.
    """
    texts = documents.select(F.col(text_column).alias("text"),
                             F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("language"))
    words = store(count_words(texts), "phrase-words")
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least).withColumnRenamed("word", "phrase")
    levels, known = [frequent], []
    last = frequent.select(F.col("id").alias("right"), F.col("phrase").alias("word"))
    for _ in range(1, longest):
        known.append(frequent_phrases(levels[-1]))
        longer = count_longer(texts, known).where(F.col("n") >= least)
        longer = store(longer.withColumn("id", F.pandas_udf(_identified, "long")("left", "right")), "phrase-pairs")
        first = levels[-1].select(F.col("id").alias("left"), "language", "phrase")
        levels.append(longer.join(first, "left").join(last, "right").select(
            "id", "language", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n"))
    phrases = levels[0].select("language", "phrase", "n", F.lit(1).alias("length"))
    for length, level in enumerate(levels[1:], 2):
        phrases = phrases.unionByName(level.select("language", "phrase", "n", F.lit(length).alias("length")))
    phrases = store(phrases, "phrases")
    return _strongest(phrases, totals, inside_percent, top)


def _strongest(phrases: DataFrame, totals: DataFrame, inside_percent: int, top: int) -> DataFrame:
    """Score the phrases of two words or more by the counts of all, and keep the best of each language."""
    candidates = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inner = (candidates.where("length > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)))
             .groupBy("language", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    kept = candidates.join(inner, ["language", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * inside_percent))
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("language", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
    counts = phrases.select("language", "phrase", "n")
    scored = (cuts.join(counts.toDF("language", "first", "l"), ["language", "first"])
              .join(counts.toDF("language", "rest", "r"), ["language", "rest"])
              .withColumn("score", F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0))) div CAST(l + r AS DECIMAL(20,0))")))
    weakest = scored.groupBy("language", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    best = Window.partitionBy("language").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(totals, "language")
            .select(F.col("language").alias("lang"), "rank", "phrase", "a", "least.l", "least.r", "n", "least.score"))
