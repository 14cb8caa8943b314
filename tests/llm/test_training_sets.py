"""Manifest, power-of-two sequences and phrases against direct computation over made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staycost.llm import binary_lengths, manifest, phrases
from staycost.llm.packing import ByteBpe
from staycost.llm.queries import received_documents, vocabulary


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _path(level: list[str], at: int) -> tuple[str, list[tuple[int, list[str]]]]:
    """Root of a tree, and the run beside a leaf on each level."""
    steps = []
    while len(level) > 1:
        first = at - at % 16
        steps.append((at % 16, level[first:at] + level[at + 1 : first + 16]))
        level, at = [_sha("".join(level[i : i + 16])) for i in range(0, len(level), 16)], at // 16
    return level[0], steps


DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree int, size string, at string, digest string"


@pytest.mark.parametrize("sources", [{"a": 4500, "b": 17, None: 3, "": 1, "é": 16}, {"only": 1}])
def test_manifest_equals_a_tree_built_in_one_place(spark, sources):
    rows = [(k * 7 % 10_007, source, "en" if k % 3 else None, k, None if k % 50 == 3 else f"Text {k}") for source, size in sources.items() for k in range(size)]
    copies = [(*row, row[4].lower() if row[4] and row[0] % 5 == 0 else row[4], 1, "x", "x", "x") for row in rows]
    random.Random(1).shuffle(copies)
    found = {(row.leaf, row.subroot): row for row in received_documents(spark.createDataFrame(copies, DOCUMENT).repartition(7)).collect()}

    def leaf(doc_id, source, lang, n_chars, text):
        values = ["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (doc_id, source, lang, n_chars, text)]
        return _sha("".join(values))

    groups = {source: sorted(row for row in rows if row[1] == source) for source in sorted(sources, key=lambda x: (x is not None, (x or "").encode()))}
    trees = [[leaf(*row) for row in group] for group in groups.values()]
    subroots = [_path(tree, 0)[0] for tree in trees]
    assert len(found) == len(rows)
    for tree, leaves, group in zip(range(len(trees)), trees, groups.values()):
        root, above = _path(subroots, tree)
        for at in {0, len(leaves) // 2, len(leaves) - 1}:
            steps = _path(leaves, at)[1] + above
            row = found[leaves[at], subroots[tree]]
            changed = row.doc_id % 5 == 0 and group[at][4] is not None
            assert (row.root, row.verified) == (root, not changed)
            assert row.proof_sha256 == _sha("".join("".join(beside) for _, beside in steps))
            digest = leaf(*group[at][:4], group[at][4].lower()) if changed else leaves[at]
            for place, beside in steps:
                digest = _sha("".join([*beside[:place], digest, *beside[place:]]))
            assert row.folded_root == digest


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "a")], "id long, part string")
    digest = manifest.row_digest(F.col("id"))
    assert manifest.check_rows(rows, "id", "part", digest, digest).where("verified").count() == 3
    assert manifest.check_rows(rows.limit(0), "id", "part", digest, digest).count() == 0


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return [None, "", " ", "<|endoftext|>", "word " * 9000, *("w" * draw.randrange(1, 40) + " é\n" * draw.randrange(900) for _ in range(40))]


def test_binary_pieces_cover_each_document_once(spark, texts):
    file = vocabulary("byte_bpe_50k.json")
    coder = ByteBpe(open(file, encoding="utf-8").read())
    documents = spark.createDataFrame([(k, text, 1, 2) for k, text in enumerate(texts)], "doc_id long, text string, length int, number int")
    pieces = binary_lengths.bucket_pieces(binary_lengths.binary_pieces(documents, file, 1, 2048), 2048).collect()
    cut = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        cut[piece.doc_id].append(piece)
    for doc_id, text in enumerate(texts):
        own = cut[doc_id]
        ids = b"".join(piece.ids for piece in own)
        assert ids == coder.encode(text or "") + b"\1\0\0\0"
        assert [piece.start for piece in own] == np.cumsum([0, *(piece.length for piece in own)])[:-1].tolist()
        assert all(piece.length == len(piece.ids) // 4 <= 2048 and piece.length.bit_count() == 1 for piece in own)
        short = [piece.length for piece in own if piece.length < 2048]
        assert len(set(short)) == len(short)
        assert {piece.doc_tokens for piece in own} == {len(ids) // 4}
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    buckets = defaultdict(list)
    for piece in pieces:
        buckets[piece.length].append(piece.number)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in buckets.values())
    with pytest.raises(ValueError):
        binary_lengths.binary_pieces(documents, file, 1, 1000)


def _collocations(rows, least, top):
    """The phrases of each language, counted in one place."""
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {phrase: a for phrase, a in counts.items() if len(phrase) > 2 and a >= least}
    inner = Counter()
    for (lang, *words), a in frequent.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner[lang, *words[i : i + n]] = max(inner[lang, *words[i : i + n]], a)
    out = defaultdict(list)
    for phrase, a in frequent.items():
        if 100 * inner[phrase] < 80 * a:
            lang, *words = phrase
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(parts))
            out[lang].append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)}


def test_collocations_equal_a_count_in_one_place(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "é", "É", " x", *(f"w{k}" for k in range(30))]
    line = lambda: "".join(draw.choices(words, [30 / (k + 1) for k in range(len(words))])[0] + draw.choice([" ", " ", "  ", "\t", " ", ", ", "\n", "."])
                           for _ in range(draw.randrange(1, 120)))
    rows = [(line(), draw.choice(["en", "de", None, ""])) for _ in range(300)]
    rows += [("New York City hall, new york", "en")] * 40 + [(None, "en"), ("", None), ("again " * 3000, "xx"), (" ,. ", "yy")]
    table = spark.createDataFrame([(*row, 1, "n") for row in rows], "text string, lang string, n int, word string").repartition(6)
    for top in (2000, 5):
        found = phrases.collocations(table, least=6, top=top)
        assert {tuple(row) for row in found.collect()} == _collocations(rows, 6, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_pairs_of_full_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "_DENSE", 50)
    draw = np.random.default_rng(0)
    ids = draw.integers(0, 1 << 60, 5000)
    ranked = np.sort(ids[:4000])
    known = phrases.Frequent(np.zeros(8, np.uint8), ranked, draw.permutation(4000))
    left, right = ids[(5000 * draw.random(60_000) ** 4).astype(int)], ids[(5000 * draw.random(60_000) ** 3).astype(int)]
    found = phrases.count_pairs(left, right, known, known)
    assert Counter(dict(zip(zip(found[0].tolist(), found[1].tolist()), found[2].tolist()))) == Counter(zip(left.tolist(), right.tolist()))
    assert len(found[0]) == len(set(zip(left.tolist(), right.tolist())))
