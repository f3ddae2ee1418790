"""The model interface used by translation jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pairloom.functions.prompts import TranslationPrompt
from pairloom.models.vocabulary import Vocabulary


@dataclass(frozen=True)
class GenerationSettings:
    """Sampling settings. The defaults favour high-probability tokens and prevent repetition loops."""

    max_new_tokens: int = 1024
    no_repeat_ngram_size: int = 3
    repetition_penalty: float = 1.2
    temperature: float = 0.2
    top_p: float = 0.9
    do_sample: bool = True


@dataclass(frozen=True)
class PromptBatch:
    """The encoded prompts for one model call, with a seed for each.

    ``terms`` holds, for each prompt, the preferred translation of at least every glossary term in its text.
    """

    prompts: Sequence[Sequence[int]]
    seeds: Sequence[int]
    settings: GenerationSettings
    vocabulary: Vocabulary
    wording: TranslationPrompt
    terms: Sequence[Mapping[str, str]] = ()

    def source_texts(self) -> list[str]:
        """Extract the source text from each prompt's system turn."""
        vocabulary = self.vocabulary
        empty_request = vocabulary.encode_chats(
            [[{"role": "user", "content": self.wording.user_turn}]]
        )[0]
        suffix_length = (
            len(empty_request) - empty_request.index(vocabulary.start_turn_id) + 1
        )
        system_turns = vocabulary.decode(
            [prompt[:-suffix_length] for prompt in self.prompts], skip_special=False
        )
        return [turn.partition(self.wording.before_text)[2] for turn in system_turns]

    def completed_with(self, responses: Sequence[str]) -> list[list[int]]:
        """Append each encoded response and an end-of-turn token to its prompt, up to ``max_new_tokens``."""
        max_new_tokens = self.settings.max_new_tokens
        end_turn_id = self.vocabulary.end_turn_id
        encoded = self.vocabulary.encode_lists(responses)
        return [
            [*prompt, *[*ids, end_turn_id][:max_new_tokens]]
            for prompt, ids in zip(self.prompts, encoded, strict=True)
        ]


class Model(Protocol):
    """Protocol for models that generate prompt completions.

    The object is pickled and sent to the executors, where each Python worker keeps one copy for all its tasks.
    Implementations should store the path to their weights and load them lazily, so the weights are not pickled.
    """

    def generate(self, batch: PromptBatch) -> Sequence[Sequence[int]]:
        """Return each prompt's token IDs followed by the generated token IDs, in input order."""
