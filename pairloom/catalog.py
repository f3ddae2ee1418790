"""Registry of the jobs available to the CLI, keyed by name."""

from pairloom.plans import (
    encoding,
    evaluation,
    intake,
    preparation,
    review,
    stages,
    steps,
    training,
    translation,
)
from pairloom.streaming import jobs as streams

_JOBS = (
    preparation.prepare_domain_corpus,
    preparation.prepare_test_corpus,
    preparation.preprocess_corpora,
    preparation.cleanse_pairs,
    preparation.filter_max_length,
    preparation.strip_quotes,
    preparation.split_train_validation,
    preparation.union_corpora,
    preparation.preparation_funnel,
    intake.validate_corpus_files,
    intake.prepare_domain_corpus_csv,
    intake.ingest_large_corpus,
    intake.normalize_splits,
    intake.publish_corpus_dataset,
    intake.replace_validation_split,
    intake.export_notes_csv,
    encoding.build_prompt_dataset,
    encoding.trainable_prompts,
    encoding.preview_splits,
    encoding.build_training_set,
    encoding.training_batches,
    encoding.truncation_report,
    encoding.approx_prompt_lengths,
    encoding.tokenize_corpus,
    encoding.build_chat_messages,
    encoding.encode_chat_prompts,
    encoding.render_chat,
    translation.translate_table,
    translation.translate_and_score_file,
    translation.translate_table_sampled,
    translation.translate_long_notes,
    translation.resume_translation,
    translation.attach_translations,
    translation.backfill_translations,
    translation.upsert_translations,
    translation.decode_generations,
    translation.assemble_translated_notes,
    translation.release_translated_notes,
    translation.generation_report,
    translation.approx_generation_latency,
    evaluation.evaluate_translations,
    evaluation.score_result_file,
    evaluation.metric_tokens,
    evaluation.bleu_ngram_stats,
    evaluation.corpus_bleu,
    evaluation.meteor_alignment,
    evaluation.sentence_meteor,
    evaluation.corpus_meteor,
    evaluation.scores_by_section,
    evaluation.scores_by_length,
    evaluation.missed_ngrams,
    evaluation.compare_systems,
    evaluation.compare_result_files,
    evaluation.system_win_loss,
    evaluation.largest_regressions,
    evaluation.bleu_confidence_interval,
    evaluation.gain_confidence_interval,
    review.side_by_side,
    review.review_sample,
    review.flag_quantity_drift,
    review.unit_changes,
    review.flag_extra_commentary,
    review.rescore_without_commentary,
    review.register_share,
    review.register_shift,
    review.flag_sentence_form,
    review.term_accuracy,
    review.flag_invented_terms,
    review.translation_consistency,
    training.learn_word_translations,
    training.validation_loss_by_epoch,
    training.train_translation_model,
    training.adapt_model_to_domain,
    stages.run_all_stages,
    streams.stream_prepare_corpus,
    streams.stream_translate_notes,
    streams.stream_decode_generations,
    streams.stream_running_scores,
    streams.stream_daily_review,
    steps.scan_csv,
    steps.scan_csv_splits,
    steps.scan_parquet,
    steps.scan_dataset_splits,
    steps.sink_csv,
    steps.sink_splits,
    steps.filter_domain,
    steps.project_pair,
    steps.rename_pair,
    steps.drop_missing,
    steps.filter_min_length,
    steps.count_rows,
    steps.cast_to_text,
    steps.collapse_whitespace,
    steps.unify_quotes,
    steps.strip_whitespace,
    steps.normalize_text,
    steps.training_prompt,
    steps.drop_text_columns,
    steps.inference_prompt,
    steps.chat_messages,
    steps.truncate_tokens,
    steps.pad_tokens,
    steps.attention_mask,
    steps.batch_generate,
    steps.drop_prompt_tokens,
    steps.cut_at_terminator,
    steps.decode_tokens,
    steps.project_scoring_pairs,
)

JOBS = {job.__name__: job for job in _JOBS}
