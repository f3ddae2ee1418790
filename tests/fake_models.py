"""Fake models for inspecting translation job requests and injecting faults."""

import json
import os
import sys
import uuid
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import Path

from pyspark import TaskContext

from pairloom.shipping import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class RecordingModel:
    """Returns the uppercased source text and records each call as a JSON file in ``folder``.

    Raises on batches containing the ``poison`` text while a file named ``broken`` exists in ``folder``.
    """

    folder: Path
    poison: str | None = None

    def generate(self, batch):
        sources = batch.source_texts()
        if self.poison in sources and (self.folder / "broken").exists():
            raise RuntimeError("the model is broken")
        call = {
            "sources": sources,
            "prompts": batch.prompts,
            "seeds": batch.seeds,
            "settings": asdict(batch.settings),
        }
        call["task"] = TaskContext.get().taskAttemptId()
        (self.folder / f"{uuid.uuid4()}.json").write_text(json.dumps(call))
        return batch.completed_with([source.upper() for source in sources])

    def calls(self):
        return [json.loads(path.read_text()) for path in self.folder.glob("*.json")]

    def sources(self):
        return sorted(source for call in self.calls() for source in call["sources"])


@dataclass(frozen=True)
class SeedEchoModel:
    """Echoes the batch's seeds. If ``dies`` is set, kills the Python worker on each task's first attempt."""

    dies: bool

    def generate(self, batch):
        if self.dies and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return batch.completed_with([str(seed) for seed in batch.seeds])


class LoadCountingModel:
    """Returns its process ID and a UUID that is unique to each model load."""

    def generate(self, batch):
        return batch.completed_with(
            [f"{os.getpid()} {self.weights}"] * len(batch.prompts)
        )

    @cached_property
    def weights(self):
        return uuid.uuid4().hex


class OvergeneratingModel:
    """Ignores the token limit, and generates past the end-of-turn token if the source text is ``"short"``."""

    def generate(self, batch):
        [[dot_id]], end_turn_id = (
            batch.vocabulary.encode_lists(["."]),
            batch.vocabulary.end_turn_id,
        )
        completions = (
            [dot_id, end_turn_id, dot_id] if source == "short" else [dot_id] * 2000
            for source in batch.source_texts()
        )
        return [
            [*prompt, *completion]
            for prompt, completion in zip(batch.prompts, completions)
        ]


class OutputDroppingModel:
    """Drops one output from every batch."""

    def generate(self, batch):
        return batch.prompts[1:]
