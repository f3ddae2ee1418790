"""Jobs that run the corpus operators on a directory of tables, with production defaults."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    explode,
    from_json,
    lit,
    octet_length,
    sha2,
    size,
)

from pairloom.llm.jaccard_join import JaccardJoin
from pairloom.llm.merkle import MerkleTree
from pairloom.llm.neighbours import find_nearest_neighbours
from pairloom.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from pairloom.llm.preferences import format_preferences
from pairloom.llm.prefix_trie import build_trie
from pairloom.llm.quality import evaluate_quality
from pairloom.llm.repeats import RepeatFinder
from pairloom.llm.sentence_pieces import PieceModel, encode_pieces
from pairloom.llm.shared_passages import count_shared_words
from pairloom.llm.staging import short_lived_results
from pairloom.llm.token_files import read_token_files, write_token_files
from pairloom.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    delete_deltas,
    insert_deltas,
)
from pairloom.llm.tokens import Encoder
from pairloom.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from pairloom.llm.warc import read_archives, resolve_revisits, write_archives
from pairloom.sources.folders import make_unique_path
from pairloom.sources.tables import read_table

# Vocabulary files in $TOKENIZER_DIR.
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

SEQUENCE_TOKENS = 2048
PACKING_END_ID = 0

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Sequence[str]] | str = URL_RULES,
    default: str = ALLOW,
) -> DataFrame:
    """Allow or block each page by URL. ``rules`` is a list of (host, path, verdict) or the name of a rules table."""
    if isinstance(rules, str):
        rules_df = read_table(spark, data_dir, rules)
    else:
        rule_arrays = spark.range(1).select(
            explode(from_json(lit(json.dumps(rules)), "array<array<string>>"))
        )
        rules_df = rule_arrays.toDF("rule").selectExpr(
            "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
        )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df, default)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose ID is divisible by ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(col("vec_id") % query_every == 0), embeddings, k
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document with a SentencePiece model and verify that it round-trips through decoding."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), PieceModel(model), check=True
    )


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition, and perplexity relative to documents in the same language."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def plan_sequences(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = WORD_VOCABULARY,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Return the packing assignment of each document chunk, with a checksum in place of its token IDs."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), Encoder(vocabulary), capacity, end_id
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def build_sequences(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = WORD_VOCABULARY,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = PACKING_END_ID,
) -> DataFrame:
    """Pack all documents into training sequences, one per row."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), Encoder(vocabulary), capacity, end_id
    )
    return assemble_sequences(pack_pieces(chunks, capacity))


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to flat token files, then read back each document's offset, length and checksum."""
    output_path = out_dir or make_unique_path(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        Encoder(vocabulary),
        end_id,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_id: str = "initial",
    removed: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
) -> DataFrame:
    """Apply a batch of documents to the token totals in ``out_dir`` and return them. Idempotent per ``batch_id``.

    ``removed`` names a table with the previous versions of the documents that the batch deletes or replaces.
    """
    encoder = Encoder(vocabulary)
    ledger = TokenLedger(spark, out_dir or make_unique_path(spark, "token-totals"))
    deltas = insert_deltas(
        count_tokens(read_table(spark, data_dir, "documents"), encoder)
    )
    if removed:
        deltas = deltas.unionByName(
            delete_deltas(count_tokens(read_table(spark, data_dir, removed), encoder))
        )
    ledger.commit(batch_id, deltas)
    return ledger.rollup()


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and count the documents similar to it."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def report_repeats(
    spark: SparkSession, data_dir: str, window: int = RepeatFinder.window
) -> DataFrame:
    """Report how much substring deduplication removes from each document, with a digest of the remaining text.

    A passage of short words can be under ``window`` bytes, and a repeat may occur within a single document, so
    ``has_shared_passage`` and ``n_shared_words`` also report passages of over 50 words shared with another document.
    """
    documents = read_table(spark, data_dir, "documents")
    shared = count_shared_words(documents).select(
        "doc_id", lit(True).alias("has_shared_passage"), "n_shared_words"
    )
    report = (
        RepeatFinder(window)
        .remove(documents)
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length("kept")).alias("n_removed"),
            size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )
    return report.join(shared, "doc_id", "left").fillna(
        {"has_shared_passage": False, "n_shared_words": 0}
    )


def build_preference_pairs(
    spark: SparkSession, data_dir: str, vocabulary: str = BYTE_VOCABULARY
) -> DataFrame:
    """Build preference training rows from the conversation turns in the ``chosen`` and ``rejected`` tables."""
    chosen, rejected = (
        read_table(spark, data_dir, name) for name in ("chosen", "rejected")
    )
    return format_preferences(chosen, rejected, vocabulary)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with duplicates as revisits, then read back and return verified record metadata."""
    output_path = out_dir or make_unique_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_path)
    records = resolve_revisits(read_archives(spark, output_path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def extract_pages(spark: SparkSession, data_dir: str, strict: bool = True) -> DataFrame:
    """Read pages from a directory of WARC archives, resolving each revisit to the HTML of its original response."""
    records = resolve_revisits(read_archives(spark, data_dir, strict=strict))
    return records.selectExpr(
        "page_id", "url", "make_valid_utf8(string(payload)) AS html", "archive", "fault"
    )


def write_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the Merkle manifest (the root, plus each document's leaf and proof) to a new directory."""
    output_path = out_dir or make_unique_path(spark, "manifest")
    with short_lived_results(spark):
        MerkleTree().manifest(read_table(spark, data_dir, "documents")).write.parquet(
            output_path
        )
    return spark.read.parquet(output_path)


def audit_documents(
    spark: SparkSession, data_dir: str, manifest: str, trusted_root: str | None = None
) -> DataFrame:
    """Find documents that were modified, removed or added since ``manifest`` was written."""
    return MerkleTree().audit(
        read_table(spark, data_dir, "documents"),
        spark.read.parquet(manifest),
        trusted_root,
    )


def certify_documents(
    spark: SparkSession, data_dir: str, manifest: str, trusted_root: str
) -> DataFrame:
    """Report in one row whether the documents exactly match ``trusted_root``. The manifest need not be trusted."""
    result = MerkleTree().certify(
        read_table(spark, data_dir, "documents"),
        spark.read.parquet(manifest),
        trusted_root,
    )
    values = {
        "is_whole": result.is_whole,
        **asdict(result),
        "coverage": float(result.coverage),
    }
    return spark.range(1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each conversation prefix with its conversation count and the savings from sharing it."""
    return build_trie(read_table(spark, data_dir, "conversations")).nodes
