"""Document operators against direct computation over small made-up documents with odd rows."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from staycost.llm import bpe, chat, digest_index, line_runs, memory, packing, passages, shards, shingle_join, toxicity
from staycost.llm import words as word_hashes
from staycost.llm.queries import vocabulary
from pyspark.sql import functions as F

# All but the first two clash with names used inside.
CLASHING = ["id", "size", "key", "at", "copied", "places", "row", "_id", "_key", "_order", "length", "number"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"{name} string" for name in CLASHING)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _documents():
    draw = random.Random(4)
    words = ["of", "the", "and", "Ü", *(f"w{k}" for k in range(400))]
    line = lambda: " ".join(draw.choice(words) for _ in range(draw.randrange(4, 12)))
    base = [[line() for _ in range(draw.randrange(1, 12))] for _ in range(25)]
    texts = ["\n".join(lines) for lines in base]
    texts += texts[:8]  # exact copies
    texts += [text.replace("w1", "x1", 1) for text in texts[:20]]  # near copies
    texts += ["\n".join([*base[k], *base[k + 1]]) for k in range(10)]  # shared passages
    texts += [None, None, "", "", " \n ", "one", "one", "two words", "again\n" * 40, "long " * 20_000]
    return [(k, text, *CLASHING) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_the_largest_id(spark, documents, rows, none):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for row in digest_index.exact_duplicates(spark, documents).collect():
        text = rows[row.doc_id][1] or ""
        assert (row.keep_id, row.group_size, row.kept) == (max(groups[text]), len(groups[text]), row.doc_id == max(groups[text]))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert digest_index.exact_duplicates(spark, none).count() == 0


def test_index_keeps_what_an_earlier_batch_brought(spark, tmp_path):
    index = digest_index.DigestIndex(spark, str(tmp_path / "index"), 4)
    index.add(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string"))
    index.add(spark.createDataFrame([(8, "a"), (9, "c")], "doc_id long, text string"))
    index.close()
    assert sorted(row.keep_id for row in index.entries().collect()) == [2, 3, 9]


def test_shards_have_planned_sizes_and_gapless_slots(documents, rows, none):
    dealt = shards.shuffle_into_shards(documents, 8).collect()
    slots = {}
    for row in dealt:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(row.doc_id for row in dealt) == [row[0] for row in rows]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shards.shuffle_into_shards(none, 8).count() == 0


def test_line_runs_with_an_earlier_copy_go(documents, rows, none):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        if text is None:
            want[doc_id] = None
            continue
        lines, gone = text.split("\n"), set()
        for size in (1, 2, 3):
            for at in range(len(lines) - size + 1):
                run = tuple(lines[at : at + size])
                counts = size in (3, len(lines)) or len(WORD.findall(" ".join(run))) >= 50
                gone |= set(range(at, at + size)) if counts and run in seen else set()
                seen.add(run)
        want[doc_id] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    assert {row.doc_id: row.text for row in line_runs.delete_repeated_runs(documents).collect()} == want
    assert line_runs.delete_repeated_runs(none).count() == 0


def test_short_runs_go_if_long_in_words_or_whole(spark):
    long, half = " ".join(f"w{k}" for k in range(50)), " ".join(f"h{k}" for k in range(25))
    texts = ["one line", "one line", "two\nlines", "two\nlines", f"a\n{long}\nb", f"c\n{long}\nd", f"{half}\n{half} x\ne",
             f"f\n{half}\n{half} x", "g\none line\nh", "e"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {row.doc_id: (row.text, row.n_removed) for row in line_runs.delete_repeated_runs(table).collect()}
    gone = {1: ("", 1), 3: ("", 2), 5: ("c\nd", 1), 7: ("f", 2), 9: ("", 1)}
    assert left == {k: gone.get(k, (text, 0)) for k, text in enumerate(texts)}


def test_passages_of_a_smaller_document_are_cut(documents, rows, none):
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    first = {}
    for doc_id, found in words.items():
        for at in range(len(found) - 12):
            first.setdefault(tuple(found[at : at + 13]), doc_id)
    for row in passages.cut_repeated_passages(documents).collect():
        found, gone = words[row.doc_id], set()
        for at in range(len(found) - 12):
            if first[tuple(found[at : at + 13])] < row.doc_id:
                gone.update(range(at, at + 13))
        assert (row.n_words, row.n_removed) == (len(found), len(gone))
        assert WORD.findall(row.text or "") == [word for at, word in enumerate(found) if at not in gone]
    assert passages.cut_repeated_passages(none).count() == 0


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_form_components(documents, rows, none, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[at : at + width]) for at in range(max(1, len(found) - width + 1))} if found else set()
    component = {doc_id: doc_id for doc_id in sets}
    for one in sets:
        for two in range(one):
            shared = len(sets[one] & sets[two])
            if shared and 100 * shared >= percent * (len(sets[one]) + len(sets[two]) - shared):
                old, new = max(component[one], component[two]), min(component[one], component[two])
                component = {doc_id: new if at == old else at for doc_id, at in component.items()}
    got = {row.doc_id: (row.n_shingles, row.component_id)
           for row in shingle_join.similar_documents(documents, width=width, percent=percent).collect()}
    assert got == {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}
    assert shingle_join.similar_documents(none, width=width, percent=percent).count() == 0


def test_repeated_rows_change_no_component(spark):
    draw = random.Random(6)
    texts = [" ".join(f"p{k}w{draw.randrange(999)}" for _ in range(60)) for k in range(12)]
    rows = [(2 * k + more, text + " end" * more) for k, text in enumerate(texts) for more in (0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.similar_documents(table.union(table)).collect()
    assert sorted((row.doc_id, row.component_id) for row in found) == sorted([(k, k - k % 2) for k in range(24)] * 2)


def test_packed_pieces_fill_sequences(documents, rows, none):
    pieces = packing.token_pieces(documents, vocabulary("byte_bpe_50k.json"), 2, 64)
    packed = packing.pack_pieces(pieces, 64).orderBy("sequence_id", "offset").collect()
    end, sequence, starts = 0, None, {}
    for row in packed:
        end = 0 if row.sequence_id != sequence else end
        assert row.offset == end and end + row.length <= 64
        end, sequence = end + row.length, row.sequence_id
        starts.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
    assert sorted(starts) == [row[0] for row in rows]
    for found in starts.values():
        at = 0
        for number, (piece, start, length) in enumerate(sorted(found)):
            assert (piece, start) == (number, at) and (number == 0 or length == 64)
            at += length
    assert packing.pack_pieces(packing.token_pieces(none, vocabulary("byte_bpe_50k.json"), 2, 64), 64).count() == 0


def test_null_texts_have_no_ids(documents):
    file = vocabulary("word_bpe_49k.json")
    ids = documents.where("text IS NULL").select(bpe.encode_texts(F.col("text"), file).alias("coded")).select("coded.ids")
    assert [tuple(row) for row in ids.select("ids", bpe.decode_ids(F.col("ids"), file)).collect()] == [([], "")] * 2


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    # Made up for the test: an insult that only toxic texts have.
    texts = [(k, " ".join([*(f"word{draw.randrange(99)}" for _ in range(60)), *["grobbelish"] * (3 * (k % 4 == 0))]), int(k % 4 == 0))
             for k in range(400)]
    table = spark.createDataFrame(texts + [(900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    detector = toxicity.train(table.where("doc_id < 300").select("doc_id", "toxic"), table.select("doc_id", "text"))
    held = table.where("doc_id >= 300").withColumn("score", toxicity.toxicity(F.col("text"), detector)).collect()
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in held) >= 0.95 * len(held)
    assert toxicity.train(table.where("false").select("doc_id", "toxic"), table).weights == (-8.0,)


def test_conversations_are_read_back(spark):
    # Made up for the test: turns that hold control strings and backslashes.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a<\\|b <|im_end|>"), (1, 2, None, None),
             (2, 5, "sys\ntem", "x"), (2, 5, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row.tree_id: row for row in chat.format_conversations(chat.linear_replies(table)).collect()}
    assert chat.read_turns(found[1].formatted) == [(role or "", text or "") for _, _, role, text in turns[:3]]
    assert chat.read_turns(found[2].formatted) == [("assistant", ""), ("sys\ntem", "x")]
    (span,) = found[1].loss_spans
    assert chat.unescape(found[1].formatted[span.start : span.start + span.length]) == turns[1][3]


def test_turns_without_a_conversation_id_form_one(spark):
    # Made up for the test.
    turns = [(None, 1, "assistant", "yes"), (None, 0, "user", "is it?"), (3, 0, "user", "hello")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row.tree_id: chat.read_turns(row.formatted) for row in chat.format_conversations(chat.linear_replies(table)).collect()}
    assert found == {None: [("user", "is it?"), ("assistant", "yes")], 3: [("user", "hello")]}


def test_best_branch_of_a_reply_tree(spark):
    replies = [(1, 1, None, 1.0), (1, 2, 1, 0.0), (1, 3, 1, 3.0), (1, 4, 3, 2.0), (1, 5, 4, 2.0), (1, 6, 7, 9.0), (1, 7, 6, 9.0)]
    table = spark.createDataFrame(replies, "tree_id long, message_id long, parent_id long, score double")
    best = sorted((row.depth, row.message_id) for row in chat.branch_paths(table).collect())
    assert best == [(0, 1), (1, 3), (2, 4), (3, 5)]


@pytest.mark.parametrize("change", [line_runs.delete_repeated_runs, passages.cut_repeated_passages, lambda rows: shards.shuffle_into_shards(rows, 3)])
def test_columns_with_any_name_stay(documents, rows, change):
    found = change(documents)
    assert found.columns[: len(CLASHING) + 2] == ["doc_id", "text", *CLASHING]
    assert {tuple(row) for row in found.select(*CLASHING).collect()} == {tuple(CLASHING)} and found.count() == len(rows)


def test_long_white_space_has_the_ids_of_the_tokenizers_library():
    file = vocabulary("byte_bpe_50k.json")
    coder, expected = packing.ByteBpe(open(file, encoding="utf-8").read()), Tokenizer.from_file(file)
    expected.no_truncation()
    for text in (" " * 2_000_000, "\n" * 1_000_000 + "end", "a" + " " * 20_000 + "b\n" + "\t" * 10_000 + "<|endoftext|>" + "　\n" * 9_000 + "!",
                 " " * 9_999 + "x", "x" + " \x1c" * 10_000):
        assert np.frombuffer(coder.encode(text), np.uint32).tolist() == expected.encode(text, add_special_tokens=False).ids


def test_long_texts_reach_workers_in_small_batches(spark):
    memory.limit_batches(spark)
    rows = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), F.lit(20_000)).alias("text"))
    sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [batch.nbytes]}) for batch in batches), "size long").collect()
    assert len(sizes) >= 7 and max(row.size for row in sizes) <= memory.BATCH_BYTES + 100_000


def test_hashing_words_takes_little_memory_beside_the_texts(monkeypatch):
    """Tables that are kept for the next texts included."""
    monkeypatch.setattr(word_hashes, "_powers", {})
    texts = pa.array(["some words of a text " * 100] * 4_000)
    tracemalloc.start()
    try:
        found = sum(len(words.hashes) for words in word_hashes.split_words(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 4_000 * 500
    assert peak < 16 << 20


def test_memory_is_given_back_after_each_batch(monkeypatch):
    given = []
    monkeypatch.setattr(memory, "give_back", lambda: given.append(True))
    before = [len(given) for _ in memory.giving_back(iter)(iter("abc"))]
    assert before == [0, 1, 2] and len(given) == 4


def test_the_passage_search_holds_little_more_than_its_texts():
    """Memory for a batch of 8 MB, also while the batches after the first are read."""
    words = np.random.default_rng(1).integers(10_000, 99_999, 1_300_000).astype(str)
    batch = pa.record_batch({"id": np.arange(1_000), "text": [" ".join(part) for part in np.split(words, 1_000)]})
    del words
    tracemalloc.start()
    try:
        sizes = [part.nbytes for _ in range(2) for part in passages._in_batches(passages._questions(batch, 13, 8))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(sizes) > 20 << 20 and max(sizes) < 4 << 20
    assert peak < 60 << 20
