"""Batch model inference over the rows of a DataFrame.

Model calls dominate the cost. Persist the returned DataFrames before reusing them to avoid repeating inference.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass
from functools import cached_property
from itertools import takewhile

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    count,
    isnotnull,
    lit,
    nullif,
    posexplode_outer,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pairloom.functions.prompts import TranslationPrompt, chat_messages
from pairloom.functions.text import concat_ordered, sentences, strip_whitespace
from pairloom.models.base import GenerationSettings, Model, PromptBatch
from pairloom.models.vocabulary import Vocabulary, default_vocabulary
from pairloom.operators.layout import BROADCAST_LIMIT_BYTES, collect_if_small
from pairloom.operators.terminology import with_glossary_terms
from pairloom.shipping import broadcast_object
from pairloom.sources.folders import store
from pairloom.sources.tables import require_columns

MAX_TASKS = 1 << 17

_GLOSSARY_TERMS_COLUMN = "_own_terms"
_RAW_CALL_TYPE = pa.struct(
    [("prompt_len", pa.int32()), ("token_ids", pa.list_(pa.int64()))]
)

# Parses a batch of model completions into one value per row.
CompletionParser = Callable[[PromptBatch, Sequence[Sequence[int]]], list]


@dataclass(frozen=True)
class Translator:
    """Translates a text column using a model and its prompt configuration.

    Each row's seed is derived from ``seed``, the row's key and its text, so task retries produce the same output.
    ``batch_size`` is the number of prompts per model call. Rows that need inference are counted and repartitioned
    across all cores, with at most ``rows_per_task`` per task, unless ``tasks`` sets the partition count. Size tasks to
    finish within minutes, since running tasks are retried when an executor is lost.

    Each prompt is passed with its ``glossary`` entries. The glossary is broadcast if it fits within
    ``broadcast_limit``; otherwise its entries are joined to the rows.
    """

    model: Model
    vocabulary: Vocabulary = field(default_factory=default_vocabulary)
    wording: TranslationPrompt = TranslationPrompt()
    settings: GenerationSettings = GenerationSettings()
    seed: int = 42
    batch_size: int = 64
    rows_per_task: int = 256
    tasks: int | None = None
    glossary: DataFrame | None = None
    broadcast_limit: int = BROADCAST_LIMIT_BYTES

    def translate(
        self, df: DataFrame, text: str = "text", key: str | None = None
    ) -> DataFrame:
        """Add or replace a ``translated`` column with the model's translation of each row's text.

        Rows with null text skip inference and get a null translation.
        """
        translation = self._ask(text, key, _decode_answers, pa.string())
        return (
            self._placed(df, text)
            .withColumn("translated", strip_whitespace(translation))
            .drop(_GLOSSARY_TERMS_COLUMN)
        )

    def generate(
        self, df: DataFrame, text: str = "text", key: str | None = None
    ) -> DataFrame:
        """Like ``translate``, but add the raw model output as ``prompt_len`` and ``token_ids`` instead."""
        generated_df = self._placed(df, text).withColumn(
            "raw_call", self._ask(text, key, _build_raw_calls, _RAW_CALL_TYPE)
        )
        return generated_df.select("*", "raw_call.*").drop(
            "raw_call", _GLOSSARY_TERMS_COLUMN
        )

    def translate_by_sentence(
        self, df: DataFrame, key: str, path: str, text: str = "text"
    ) -> DataFrame:
        """Translate each sentence separately and concatenate the results in order.

        Returns the key column, ``n_sentences`` and ``translated``. Sentence translations are written to ``path`` before
        aggregation. ``key`` must be unique, so that each group holds only the sentences of a single text.
        """
        sentences_df = df.select(
            key,
            isnotnull(text).alias("has_text"),
            posexplode_outer(sentences(text)).alias("place", "sentence"),
        )
        full_translation = concat_ordered(
            nullif("translated", lit("")), "place", separator=" "
        )
        return (
            store(self.translate(sentences_df, "sentence", key), path)
            .groupBy(key)
            .agg(
                count("sentence").cast("int").alias("n_sentences"),
                when(bool_or("has_text"), full_translation).alias("translated"),
            )
        )

    @property
    def description(self) -> str:
        """The configuration that determines the output. Dataclass models are identified by fields, others by class."""
        model = self.model if is_dataclass(self.model) else type(self.model)
        return repr(
            [model, self.vocabulary.fingerprint, self.wording, self.settings, self.seed]
        )

    @cached_property
    def _shared_model(self) -> Broadcast:
        return broadcast_object(self.model)

    @cached_property
    def _shared_terms(self) -> Broadcast | None:
        """The full glossary as a broadcast dictionary, or None if it exceeds the broadcast limit."""
        if self.glossary is None:
            return broadcast_object({})
        entries = collect_if_small(
            self.glossary.select("term", "korean"), self.broadcast_limit
        )
        return (
            None
            if entries is None
            else broadcast_object(dict(zip(*entries.to_pydict().values())))
        )

    def _placed(self, df: DataFrame, text: str) -> DataFrame:
        require_columns(df, [text], "The table to translate")
        prepared_df = (
            df
            if self._shared_terms
            else with_glossary_terms(df, self.glossary, text, _GLOSSARY_TERMS_COLUMN)
        )
        return prepared_df.repartition(
            self.tasks or self._n_tasks(df.where(isnotnull(text)))
        )

    def _n_tasks(self, df: DataFrame) -> int:
        n_rows = df.count()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return min(
            max(math.ceil(n_rows / self.rows_per_task), min(n_cores, n_rows), 1),
            MAX_TASKS,
        )

    def _ask(
        self,
        text: str,
        key: str | None,
        parser: CompletionParser,
        result_type: pa.DataType,
    ) -> Column:
        """Build a column expression that runs inference on each row.

        Encoding, generation and parsing run in a single UDF, so each task uses one Python worker, which keeps the model
        loaded for the next task. Requests are deduplicated within each Arrow batch.
        """
        model = self._shared_model
        vocabulary = self.vocabulary.broadcast()
        broadcast_terms = self._shared_terms
        settings = self.settings
        prompt_template = self.wording
        batch_size = self.batch_size

        def generate_batch(
            chats: Sequence[list[dict]],
            seeds: Sequence[int],
            terms: Sequence[Mapping[str, str]],
        ) -> list:
            batch = PromptBatch(
                vocabulary.value.encode_chats(chats),
                seeds,
                settings,
                vocabulary.value,
                prompt_template,
                terms,
            )
            completions = model.value.generate(batch)
            if len(completions) != len(chats):
                raise ValueError(
                    f"The model gave {len(completions)} answers to {len(chats)} prompts."
                )
            return parser(batch, completions)

        @arrow_udf(from_arrow_type(result_type))
        def run_inference(
            chats: pa.Array, seeds: pa.Array, joined_terms: pa.Array
        ) -> pa.Array:
            terms = (
                broadcast_terms.value if broadcast_terms else dict(row_terms or ())
                for row_terms in joined_terms.to_pylist()
            )
            rows = list(zip(chats.to_pylist(), seeds.to_pylist(), terms))
            requests = [(seed, str(chat)) for chat, seed, _ in rows]
            row_by_request = {
                request: row
                for request, row in zip(requests, rows)
                if row[0] is not None
            }
            unique_requests = list(row_by_request)
            results = {}
            for start in range(0, len(unique_requests), batch_size):
                batch_requests = unique_requests[start : start + batch_size]
                results.update(
                    zip(
                        batch_requests,
                        generate_batch(*zip(*map(row_by_request.get, batch_requests))),
                    )
                )
            return pa.array([results.get(request) for request in requests], result_type)

        chat = when(isnotnull(text), chat_messages(text, prompt_template))
        seed = shiftrightunsigned(xxhash64(lit(self.seed), key or text, text), 1)
        # Mark the UDF nondeterministic so the optimiser cannot duplicate it in a filter and run inference twice.
        return run_inference.asNondeterministic()(
            chat,
            seed,
            lit(None).cast("string") if broadcast_terms else _GLOSSARY_TERMS_COLUMN,
        )


def _build_raw_calls(
    batch: PromptBatch, completions: Sequence[Sequence[int]]
) -> list[tuple]:
    return [(len(prompt), ids) for prompt, ids in zip(batch.prompts, completions)]


def _decode_answers(
    batch: PromptBatch, completions: Sequence[Sequence[int]]
) -> list[str]:
    """Decode each completion without its prompt prefix, truncating at the token limit or the first stop token."""
    max_new_tokens = batch.settings.max_new_tokens
    stop_ids = batch.vocabulary.stop_ids
    generated_ids = (
        ids[len(prompt) : len(prompt) + max_new_tokens]
        for prompt, ids in zip(batch.prompts, completions)
    )
    return batch.vocabulary.decode(
        [
            list(takewhile(lambda token: token not in stop_ids, ids))
            for ids in generated_ids
        ]
    )
