"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. A text is cut into
windows of a few words; a window that the toxic dictionary makes clearly shorter than the
ordinary one speaks for toxicity. The shares of windows above several thresholds are weighed by a logistic
regression, which calibrates them to a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycost.llm.memory import giving_back, limit_batches

#: Most labelled texts of each class that training reads; they are chosen by a hash of their id.
TRAINING_TEXTS = 1500
WINDOW_WORDS = 4
#: Bytes by which the toxic dictionary has to win.
THRESHOLDS = range(1, 10)

#: Begins every window and ends both dictionaries, so that each window is stored compressed.
_HEAD = bytes(range(128, 168))
#: Ends every window and the dictionaries: the last bytes of an input are never matched.
_TAIL, _CLOSE = bytes(range(1, 9)), bytes(range(200, 212))
_STEM = 5


class Detector(NamedTuple):
    """Trained dictionaries and weights; small, and sent along with the tasks."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _words_by_stem(text: str) -> dict[str, set[str]]:
    stems: dict[str, set[str]] = {}
    for word in set(text.lower().split()):
        if len(word) > 2:
            stems.setdefault(f" {word}"[:_STEM], set()).add(f" {word}")
    return stems


def train_dictionary(own: list[str], other: list[str]) -> bytes:
    """Dictionary of word beginnings that are typical of ``own`` texts, the most frequent last.

    Typical beginnings occur in 4 % of the texts (3 at least) and eight times as often as in
    ``other``. Each is carried on for as long as most of its words agree.
    """
    count, rival, words = Counter(), Counter(), {}
    for text in own:
        for stem, found in _words_by_stem(text).items():
            count[stem] += 1
            words.setdefault(stem, Counter()).update(found)
    for text in other:
        rival.update(_words_by_stem(text).keys())
    typical = [stem for stem, n in count.items() if n >= max(3, 0.04 * len(own))
               and n / len(own) >= 8 * (rival[stem] + 0.5) / max(1, len(other))]
    parts = []
    for stem in sorted(typical, key=lambda stem: (count[stem], stem)):
        part = stem
        while True:
            after = Counter()
            for word, n in words[stem].items():
                if word.startswith(part):
                    after[word[len(part) : len(part) + 1]] += n
            letter, n = after.most_common(1)[0]
            if not letter or n < 0.6 * after.total():
                break
            part += letter
        parts.append(part)
    return b"\xff\xfe" * 20 + "".join(parts).encode() + _HEAD + _CLOSE


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=5, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings)


@lru_cache(maxsize=8)
def _compressors(toxic: bytes, ordinary: bytes) -> tuple:
    return _compressor(toxic), _compressor(ordinary)


def window_shares(text: str, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Share of a text's windows that exceed each threshold, and whether any does; 0 without words."""
    short, plain = _compressors(toxic, ordinary)
    words = text.lower().split()
    gains = []
    for start in range(0, len(words), WINDOW_WORDS):
        window = _HEAD + (" " + " ".join(words[start : start + WINDOW_WORDS])).encode("utf-8", "replace") + _TAIL
        gains.append(len(plain.compress(window)) - len(short.compress(window)))
    if not gains:
        return np.zeros(2 * len(THRESHOLDS))
    above = np.array(gains)[:, None] >= np.array(THRESHOLDS)
    return np.concatenate([np.sqrt(above.mean(axis=0)), above.any(axis=0)])


def train(labelled: DataFrame, documents: DataFrame) -> Detector:
    """Train on ``labelled`` (``doc_id, toxic``; null labels are skipped) and the ``documents``' texts.

    At most ``TRAINING_TEXTS`` texts of each class are read to the driver. Without both classes the detector knows only
    the share of toxic labels.
    """
    limit_batches(documents.sparkSession)
    known = labelled.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Detector(b"", b"", (8.0 if totals.get(1) else -8.0,))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
              for kind in (0, 1)]
    rows = documents.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("doc_id", "toxic", "text").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    texts, labels = [text or "" for text in rows["text"]], rows["toxic"].to_numpy()
    fold = rows.groupby("toxic").cumcount().to_numpy() % 2  # both halves hold both classes
    features = np.zeros((len(rows), 2 * len(THRESHOLDS)))
    for part in (0, 1):  # each half is measured with dictionaries of the other half
        pair = _dictionaries(texts, labels, fold != part)
        for at in np.flatnonzero(fold == part):
            features[at] = window_shares(texts[at], *pair)
    share = np.array([totals[int(label)] / max(1, (labels == label).sum()) for label in labels])
    weights = _fit_logistic(features, labels, share / share.sum() * len(rows))
    return Detector(*_dictionaries(texts, labels, fold >= 0), tuple(weights))


def _dictionaries(texts: list[str], labels: np.ndarray, use: np.ndarray) -> tuple[bytes, bytes]:
    toxic = [texts[at] for at in np.flatnonzero(use & (labels == 1))]
    ordinary = [texts[at] for at in np.flatnonzero(use & (labels == 0))]
    return train_dictionary(toxic, ordinary), train_dictionary(ordinary, toxic)


def _fit_logistic(features: np.ndarray, labels: np.ndarray, importance: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Weights, intercept first, by Newton's method."""
    given = np.column_stack([np.ones(len(features)), features])
    weights, penalty = np.zeros(given.shape[1]), np.full(given.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(given @ weights, -30, 30)))
        slope = given.T @ (importance * (labels - chance)) - penalty * weights
        curve = (given * (importance * chance * (1 - chance))[:, None]).T @ given + np.diag(penalty)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def toxicity(text: Column, detector: Detector) -> Column:
    """Score from 0 to 1 of every whole text; null is read as empty."""
    weights = np.array(detector.weights)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            shares = [window_shares(text or "", detector.toxic, detector.ordinary) if len(weights) > 1 else []
                      for text in batch]
            sums = np.array([weights[0] + float(np.dot(weights[1:], share)) for share in shares])
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -30, 30))), dtype="float64")

    return F.pandas_udf(giving_back(score), "double")(text)
