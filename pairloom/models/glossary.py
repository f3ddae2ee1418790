"""A model that needs no weights, for dry runs and as a baseline when comparing real models."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pairloom.models.base import PromptBatch

_WORD_PATTERN = re.compile("[A-Za-z]+")


@dataclass(frozen=True)
class GlossaryModel:
    """Copies the source text, replacing each glossary word with its preferred Korean translation."""

    def generate(self, batch: PromptBatch) -> list[list[int]]:
        return batch.completed_with(
            list(map(_replace_terms, batch.source_texts(), batch.terms))
        )


def _replace_terms(source: str, korean: Mapping[str, str]) -> str:
    return _WORD_PATTERN.sub(
        lambda match: korean.get(match[0].lower(), match[0]), source
    )
