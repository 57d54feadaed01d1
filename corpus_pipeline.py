"""Preparation of a document corpus for training, stage by stage.

Poor documents go, then lines that repeat across documents, then near duplicates;
the rest is mixed so that small sources count for more, and encoded into ids.
Each stage reads what the one before has written, so a stop costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import line_dedup, mixing, quality_model, sentencepiece_codec, simhash
from farebox.llm.tables import read_table, stored


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fit the quality classifier on the labelled documents and keep those that it accepts."""
    stats = quality_model.document_statistics(docs)
    labels = quality_model.training_labels(read_table(spark, folder, "labels"))
    return quality_model.keep_good_documents(docs, quality_model.fit_quality_model(stats, labels), threshold=0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove long lines found in five documents or more from all but one of them."""
    kept = line_dedup.dedup_lines(docs, min_chars=40, min_docs=5)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most four bits."""
    return simhash.drop_near_duplicates(docs, words=4, distance=4)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that each source counts with the square root of its size."""
    return mixing.mix_sources(docs, epochs=1.0).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every document into ids of the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_and_decode(docs, model_file)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_target_weights),
    ("SentencePiece encoding and decoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the encoded documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
