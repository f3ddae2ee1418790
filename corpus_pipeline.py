"""Build packed training sequences from raw documents: spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the previous stage's output. All stages treat null text as empty, drop rows with a null id,
deduplicate by id, and return no rows for empty input. All but the last preserve every input column.
Texts of any length are processed without truncation; a single text must fit in a task's memory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pairloom.llm.documents import filter_by_doc_ids
from pairloom.llm.jaccard_join import JaccardJoin
from pairloom.llm.jobs import PACKING_END_ID, SEQUENCE_TOKENS, WORD_VOCABULARY
from pairloom.llm.packing import chunk_documents, pack_pieces
from pairloom.llm.quality import evaluate_quality
from pairloom.llm.repeats import RepeatFinder
from pairloom.llm.staging import short_lived_results
from pairloom.llm.tokens import Encoder
from pairloom.session import get_session
from pairloom.sources.folders import exists, make_unique_path, scratch_folder, store
from pairloom.sources.tables import read_table

# A duplicate passage is removed if it reaches either the word or the byte threshold.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 250
# Minimum byte length of PASSAGE_WORDS words: one byte per word plus single-byte separators.
DEDUP_WINDOW_BYTES = 2 * PASSAGE_WORDS - 1


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and fall within their language's perplexity range."""
    return filter_by_doc_ids(docs, evaluate_quality(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return filter_by_doc_ids(
        docs, JaccardJoin().classes(docs).where("doc_id = class_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that still occurs more than once, and drop documents left empty as a result."""
    return RepeatFinder(
        DEDUP_WINDOW_BYTES, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS
    ).clean(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return pack_pieces(
        chunk_documents(
            docs, Encoder(WORD_VOCABULARY), SEQUENCE_TOKENS, PACKING_END_ID
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Only the final output is retained, in the new directory ``out_dir`` or, by default, under the shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    out_dir = out_dir or make_unique_path(spark, "packed-corpus")
    if exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already.")
    with scratch_folder(spark, "corpus-stages") as staging_dir:
        paths = [f"{staging_dir}/{name}" for name, _ in STAGES[:-1]] + [out_dir]
        for (_, stage), path in zip(STAGES, paths):
            with short_lived_results(spark):
                docs = store(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(get_session(), options.data_dir, options.out_dir)
