"""What the jobs return for a folder of tables, against plain computation, and the stages from documents to sequences."""

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from staycost.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made up for the test: texts of random words, with copies, shared passages, and insults that ``labels`` marks."""
    draw = random.Random(8)
    line = lambda size: " ".join(f"w{draw.randrange(3000)}" for _ in range(size))
    texts = {k: "\n".join(line(12) for _ in range(draw.randrange(6, 20))) for k in range(60)}
    texts |= {100: texts[1] + "\nend", 101: line(70) + " " + texts[2].split("\n", 1)[1].replace("\n", " ") + " " + line(70)}
    texts |= {102: texts[3], 103: None, 104: "", 105: "é\t\n x"}
    texts |= {200 + k: f"{line(20)} grobbelish {line(20)} grobbelish {line(9)} grobbelish" for k in range(30)}
    folder = tmp_path_factory.mktemp("tables")
    documents = spark.createDataFrame([(k, "web", "en", None if text is None else len(text), text) for k, text in texts.items()],
                                      "doc_id long, source string, lang string, n_chars long, text string")
    documents.repartition(3).write.parquet(f"{folder}/documents.parquet")
    documents.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("toxic")).write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts


def test_shards_carry_size_and_checksum(spark, tables):
    folder, texts = tables
    rows = queries.document_shards(spark, folder).collect()
    data = {k: (text or "").encode() for k, text in texts.items()}
    assert {row.doc_id: (row["size"], row.text_crc32) for row in rows} == {k: (len(x) + 1, zlib.crc32(x)) for k, x in data.items()}
    sizes = [sum(row.shard == shard for row in rows) for shard in range(queries.SHARDS)]
    assert max(sizes) - min(sizes) <= 1


def test_kept_words_have_the_digest_of_what_is_left(spark, tables):
    folder, texts = tables
    words, first = {k: WORD.findall(text or "") for k, text in texts.items()}, {}
    for k in sorted(words):
        for at in range(len(words[k]) - 12):
            first.setdefault(tuple(words[k][at : at + 13]), k)
    for row in queries.documents_without_repeated_passages(spark, folder).collect():
        found = words[row.doc_id]
        gone = {at + step for at in range(len(found) - 12) if first[tuple(found[at : at + 13])] < row.doc_id for step in range(13)}
        kept = " ".join(word for at, word in enumerate(found) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_documents_fill_as_few_sequences_as_their_tokens_need(spark, tables):
    folder, texts = tables
    coder = Tokenizer.from_file(queries.vocabulary("byte_bpe_50k.json"))
    coder.no_truncation()
    total = sum(len(coder.encode(text or "", add_special_tokens=False).ids) + 1 for text in texts.values())
    rows = queries.packed_documents(spark, folder).collect()
    assert sum(row.length for row in rows) == total
    assert len({row.sequence_id for row in rows}) <= -(-total // queries.SEQUENCE_TOKENS) + 1
