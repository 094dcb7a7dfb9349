"""The corpus jobs of this package, each a function of ``(spark, input_folder)``.

The input folder holds ``documents``, ``embeddings`` and ``conversations`` as
Parquet.  Each job reads its whole table and applies one operator to it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import chat, hard_negatives, language_id, language_model, licences, mixing, packing, personal_data, repeated_passages, spot_signatures, top_vectors, turns
from tillstar.llm.similar import similar_sets


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 or more on 4-word shingles."""
    found = similar_sets(_table(spark, folder, "documents"), n=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training: one fold of ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a trigram model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    model = language_model.train(docs.where(~_held_out(7)))
    scores = language_model.score_texts(docs, model)
    return scores.select("doc_id", _held_out(7).alias("held_out"), *scores.columns[1:])


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licences.scan_licences(_table(spark, folder, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what the windows hold."""
    return chat.conversation_digest(chat.chat_windows(conversations))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048, by the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, size=2048)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with source weights 5, 2, 1."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), most_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled text of three quarters of them."""
    docs = _table(spark, folder, "documents")
    samples = language_id.sample_languages(docs.where(~_held_out(4)))
    found = language_id.identify_languages(docs.select("doc_id", "text"), samples)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_bits")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products for every hundredth vector, over all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_vectors.top_vectors(vectors, F.col("vec_id") % 100 == 0, k=10, scale=1024)


def fingerprint_edits(edited: DataFrame) -> DataFrame:
    """Fingerprint texts beside an edited version and the text that follows.

    Reads ``doc_id``, ``text``, ``edited_text`` and ``next_text``; the likeness of
    the first fingerprint to the other two tells how far an edit can be traced.
    """
    told = edited.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited_sha256", F.sha2("edited_text", 256))
    texts = {"text": "fingerprint", "edited_text": "edited_fingerprint", "next_text": "next_fingerprint"}
    near = {"near_edited": ("text", "edited_text"), "near_next": ("text", "next_text")}
    return spot_signatures.fingerprints(told, texts, near).drop("next_fingerprint")


def conversation_repairs(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each listed conversation, from its rows as they arrived."""
    return turns.repair_report(rows, conversations)


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that stand earlier."""
    left = repeated_passages.without_repeats(_table(spark, folder, "documents"), length=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
