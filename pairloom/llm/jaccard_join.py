"""Self-join a corpus on the Jaccard similarity of word shingles."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nvl, zeroifnull

from pairloom.llm.batches import Columns, map_texts
from pairloom.llm.components import connected_components
from pairloom.llm.documents import select_texts
from pairloom.llm.lsh_forest import LSHForest, find_candidate_edges
from pairloom.llm.minhash import (
    SHINGLE_WORDS,
    shingle_hashes,
    compute_signatures,
    word_hashes,
)
from pairloom.llm.ragged import Ragged, lengths_to_offsets
from pairloom.llm.staging import Stage, keep, staging
from pairloom.llm.verification import CandidateVerifier
from pairloom.llm.words import dictionary_encode_words
from pairloom.operators.skew import join_salted


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Documents with the same word sequence are exact duplicates, and only the canonical one (smallest ID) is searched.
    The LSH forest groups candidates into neighbourhoods, within which every candidate link is verified exactly. Nothing
    is capped, and no task holds more than about twice ``block_bytes`` of one neighbourhood at a time.

    Words are case-sensitive and split on ASCII whitespace. A text shorter than one shingle is linked only to its exact
    duplicates, and null or blank texts are never linked. Rows with a null ID are dropped, the rest are deduplicated by
    ID, and extra columns are ignored. Texts are never truncated, and empty input produces empty output.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    forest: LSHForest = LSHForest()
    block_bytes: int = 3 << 20

    def classes(self, documents: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning each ``doc_id`` with its ``class_id``, ``n_links`` and ``copy_of``.

        ``class_id`` is the smallest ID in the connected component. ``n_links`` counts the other documents that meet the
        threshold, including exact duplicates. ``copy_of`` is the canonical ID, which may be the document's own.
        """
        with staging(documents.sparkSession, "jaccard") as stage:
            members, candidates, edges = self._search(documents, stage)
            link_counts = stage(
                self._verifier.link_counts(candidates, edges, stage)
            ).withColumnRenamed("doc_id", "copy_of")
            link_totals = link_counts.groupBy("copy_of").agg(
                F.sum("n_similar").alias("n_similar")
            )
            roots = connected_components(
                link_counts.select("copy_of", "root"), stage
            ).toDF("copy_of", "class_id")
            classes = join_salted(
                stage(members), link_totals.join(roots, "copy_of"), "copy_of", "left"
            ).select(
                "doc_id",
                coalesce("class_id", "copy_of").alias("class_id"),
                (col("n_copies") - 1 + zeroifnull("n_similar")).alias("n_links"),
                "copy_of",
            )
            return keep(classes, "similarity-classes")

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return similar pairs of distinct texts and a mapping from documents to canonical IDs.

        The first DataFrame has ``doc_id``, a greater ``other_id`` and their ``similarity``; it grows quadratically with
        the size of a near-duplicate cluster. The second maps every ``doc_id`` to the ``copy_of`` ID used in the pairs.
        """
        with staging(documents.sparkSession, "jaccard") as stage:
            members, candidates, edges = self._search(documents, stage)
            links = keep(
                self._verifier.links(candidates, edges, stage), "similarity-links"
            )
            return links, keep(members.select("doc_id", "copy_of"), "copies")

    @property
    def _verifier(self) -> CandidateVerifier:
        return CandidateVerifier(self.threshold, self.shingle_words, self.block_bytes)

    def _search(
        self, documents: DataFrame, stage: Stage
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the canonical ID mapping, candidate texts with their neighbourhoods, and LSH candidate edges."""
        texts = select_texts(documents)
        sketches = stage(
            map_texts(texts, self._sketch, "digest binary, signature binary")
        )
        sketches = sketches.withColumn(
            "digest", coalesce("digest", col("doc_id").cast("string").cast("binary"))
        )
        canonical = sketches.groupBy("digest", "signature")
        canonical = stage(
            canonical.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
        )
        duplicated = canonical.where("n_copies > 1").select(
            "digest", col("doc_id").alias("copy_of"), "n_copies"
        )
        members = join_salted(
            sketches.select("doc_id", "digest"), duplicated, "digest", "left"
        ).select(
            "doc_id",
            coalesce("copy_of", "doc_id").alias("copy_of"),
            nvl("n_copies", lit(1)).alias("n_copies"),
        )

        edges = stage(
            find_candidate_edges(canonical, self.forest, self.threshold, stage)
        )
        neighbours = connected_components(edges, stage).toDF("doc_id", "neighbourhood")
        candidates = texts.join(
            neighbours.join(canonical.select("doc_id", "n_copies"), "doc_id"), "doc_id"
        )
        return members, stage(candidates), edges

    def _sketch(self, texts: pa.Array) -> Columns:
        """Compute each text's word digest (null if it has no words) and MinHash signature (null if no shingles)."""
        words = word_hashes(*dictionary_encode_words(texts))
        digests = [
            xxhash.xxh3_128_digest(row) if row else None
            for row in words.to_binary().to_pylist()
        ]
        shingles = shingle_hashes(words, self.shingle_words)
        size = self.forest.signature_size
        signatures = Ragged(
            compute_signatures(shingles, size).ravel(),
            lengths_to_offsets(size * (shingles.lengths > 0)),
        )
        return digests, pc.if_else(shingles.lengths > 0, signatures.to_binary(), None)
