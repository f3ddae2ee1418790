"""A causal language model in the ``transformers`` format. Executors need ``torch`` and ``transformers``."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from functools import cached_property

from pairloom.models.base import PromptBatch


@dataclass
class PretrainedModel:
    """Lazily loads the weights from ``path`` in each Python worker."""

    path: str
    dtype: str = "bfloat16"

    def generate(self, batch: PromptBatch) -> list[list[int]]:
        """Generate one completion at a time, since sampling uses a global RNG and each row has its own seed."""
        torch, _ = _import_libraries()
        options = {
            **asdict(batch.settings),
            "eos_token_id": list(batch.vocabulary.stop_ids),
        }
        completions = []
        for prompt, seed in zip(batch.prompts, batch.seeds):
            input_ids = torch.tensor([prompt], device=self._network.device)
            torch.manual_seed(seed)
            completions.append(
                self._network.generate(
                    input_ids, attention_mask=torch.ones_like(input_ids), **options
                )[0].tolist()
            )
        return completions

    @cached_property
    def _network(self):
        _, transformers = _import_libraries()
        return transformers.pipeline(
            "text-generation", model=self.path, dtype=self.dtype, device_map="auto"
        ).model


def _import_libraries():
    try:
        import torch
        import transformers
    except ImportError as error:
        raise RuntimeError(
            "PretrainedModel needs torch and transformers on every executor."
        ) from error
    return torch, transformers
