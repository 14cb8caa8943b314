"""Jobs over the tables ``documents``, ``embeddings`` and ``conversations`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycost.llm import (
    binary_lengths, bpe, cap_filters, chat, digest_index, line_runs, manifest, packing, passages, phrases, shards, shingle_join,
    toxicity,
)
from staycost.sources.tables import read_table

SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: The longest sequence and the last token of a document, where documents are cut into powers of two.
BUCKET_TOKENS, END_OF_PIECES = 2048, 1


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    file = vocabulary("word_bpe_49k.json")
    coded = read_table(spark, tables_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", bpe.encode_texts(F.col("text"), file).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " "), 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = packing.token_pieces(documents, vocabulary("byte_bpe_50k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checked = pieces.select("doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(checked, SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    return digest_index.exact_duplicates(spark, read_table(spark, tables_dir, "documents"))


def conversations_with(turns: DataFrame) -> DataFrame:
    """Format every conversation of ``turns`` and digest what the result holds."""
    formatted = chat.format_conversations(chat.linear_replies(turns))
    return chat.conversation_digests(formatted).withColumnRenamed("tree_id", "conv_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into shards of equal row counts."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(documents, SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of each label: links, components and which vector stays."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return cap_filters.similar_vectors(vectors, "vec_id", "embedding", "label")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90 % similar."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


#: One labelled document in this many is held out of training.
HOLD_OUT = 5


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels of documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    detector = toxicity.train(labels.where(~_held_out("doc_id")), documents)
    scored = documents.select("doc_id", _held_out("doc_id").alias("held_out"),
                              toxicity.toxicity(F.col("text"), detector).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeated_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long runs of lines, and whole documents, that an earlier one has."""
    return line_runs.delete_repeated_runs(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and how many stand in 13 words in a row of an earlier document."""
    cut = passages.cut_repeated_passages(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def strongest_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most exclusively."""
    return phrases.collocations(read_table(spark, tables_dir, "documents", ["text", "lang"]))


def binary_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence of every piece of every document, cut into lengths that are powers of two."""
    documents = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    pieces = binary_lengths.binary_pieces(documents, vocabulary("byte_bpe_50k.json"), END_OF_PIECES, BUCKET_TOKENS)
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return binary_lengths.bucket_pieces(checked, BUCKET_TOKENS).withColumn("offset", F.lit(0).cast("long"))


def received_documents(documents: DataFrame) -> DataFrame:
    """Check the copies of documents whose text is in ``received_text`` against the manifest of the originals."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    return manifest.check_rows(documents, "doc_id", "source", manifest.row_digest(*fields, F.col("text")),
                               manifest.row_digest(*fields, F.col("received_text")))
