"""End-to-end tests of the corpus pipeline, from raw documents to packed sequences."""

import runpy
import sys
from string import ascii_letters

import corpus_pipeline
from pairloom.llm.staging import keep, short_lived_results
from pairloom.sources.folders import list_dir, exists, make_unique_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_packing import assert_gapless, expected_pieces


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(40)] + [
        generate_text(40, 20_000)
    ]
    passage = generate_text(99, 80)
    texts_with_passage = [
        f"{generate_text(50, 150)}a{passage}k{generate_text(51, 60)}",
        f"{generate_text(52, 150)}e{passage}t{generate_text(53, 60)}",
    ]
    # Synthetic low-quality documents.
    low_quality_texts = [
        "buy now " * 100,
        " ".join(f"{n * 7919:x}Z" for n in range(100)),
    ]
    texts = [
        *clean_texts,
        *texts_with_passage,
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 0),
        *low_quality_texts,
        *EDGE_CASE_TEXTS,
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    staging_dir = make_unique_path(spark, "any").rpartition("/")[0]
    entries_before = list_dir(spark, staging_dir)

    rows = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/packed").collect()

    assert list_dir(spark, staging_dir) == entries_before
    expected_texts = [
        *clean_texts,
        *(text.replace(passage, "") for text in texts_with_passage),
    ]
    assert sorted(row[:5] for row in rows) == list(
        expected_pieces(dict(enumerate(expected_texts)), 2048)
    )
    assert_gapless(rows, 2048)


def test_removes_repeated_passages_of_at_least_51_words_or_250_bytes(spark):
    at_threshold = [
        " ".join(ascii_letters[:51]),
        "".join(map(str, range(10_000, 10_050))),
    ]
    below_threshold = [
        " ".join(ascii_letters[::-1][:50]),
        "".join(map(str, range(70_000, 70_050)))[:249],
    ]
    texts = [
        f"{left}{passage}{right}"
        for passage in at_threshold + below_threshold
        for left, right in ("()", "[]")
    ]

    rows = (
        corpus_pipeline.cut_repeated_passages(
            spark, make_documents_df(spark, texts), ""
        )
        .select("doc_id", "text")
        .collect()
    )

    assert [row.text for row in sorted(rows)] == ["()", "[]"] * 2 + texts[4:]


def test_cleanup_deletes_only_results_staged_inside_context(spark):
    outer_df = keep(spark.range(3), "earlier")
    with short_lived_results(spark):
        files = keep(outer_df, "inside").inputFiles()
    assert files and not any(exists(spark, file) for file in files)
    assert keep(outer_df, "later").count() == 3


def test_all_stages_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    results = [stage(spark, empty_df, "") for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 4
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])


def test_cli_lists_corpus_jobs(monkeypatch, capsys):
    monkeypatch.setattr(sys, "argv", ["pairloom.llm", "list"])
    runpy.run_module("pairloom.llm", run_name="__main__")
    assert {"rate_quality", "build_sequences"} <= {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    }
