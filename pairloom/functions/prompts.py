"""Build training prompts, inference prompts and chat messages. Values are always inserted verbatim, without escaping."""

from __future__ import annotations

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, concat_ws, lit, struct

# The tagged format that the model is trained on.
TRAINING_TEMPLATE = """\
<med_translation>
<en_to_ko>
<source_text> {input} </source_text>
<target_text> {output} </target_text>
<end_translation>"""


@dataclass(frozen=True)
class TranslationPrompt:
    """Prompt for a translation request: a system turn with instructions and the source text, then a user turn."""

    instructions: str = (
        "Translate into one formal Korean sentence. Keep numbers, units and terms exact. Invent nothing."
    )
    source_label: str = "English: "
    user_turn: str = "Korean:"

    @property
    def before_text(self) -> str:
        """The system prompt prefix that precedes the source text."""
        return f"{self.instructions}\n{self.source_label}"


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens and delimiters used to format turns for a chat model."""

    start_turn: str = "<|start_turn|>"
    after_role: str = "\n"
    end_turn: str = "<|eot_id|>"
    opening: str = ""
    answering_role: str = "assistant"


def fill_template(template: str) -> Column:
    """Render a template, replacing each ``{name}`` placeholder with the value of that column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(col(name))
    return concat(*parts)


def get_template_prefix(template: str, name: str) -> str:
    """Return the template lines before the one containing ``{name}``, without the trailing newline."""
    return template[: template.index(f"{{{name}}}")].rpartition("\n")[0]


def build_inference_prompt(
    text: Column | str, prompt: TranslationPrompt = TranslationPrompt()
) -> Column:
    """Build the system prompt: the instructions followed by the labeled source text."""
    return concat(lit(prompt.before_text), text)


def chat_messages(
    text: Column | str, prompt: TranslationPrompt = TranslationPrompt()
) -> Column:
    """Build the system and user messages of a translation request as an array of (role, content) structs."""
    turns = {
        "system": build_inference_prompt(text, prompt),
        "user": lit(prompt.user_turn),
    }
    return array(
        *(
            struct(lit(role).alias("role"), content.alias("content"))
            for role, content in turns.items()
        )
    )


def render_turn(
    role: Column | str, text: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Render one complete chat turn, treating a null role or text as empty."""
    return concat_ws(
        "",
        lit(template.start_turn),
        role,
        lit(template.after_role),
        text,
        lit(template.end_turn),
    )


def append_generation_prompt(
    turns: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Prepend the template's opening to the rendered turns and append the header of the turn to be generated."""
    generation_prompt = (
        template.start_turn + template.answering_role + template.after_role
    )
    return concat(lit(template.opening), turns, lit(generation_prompt))
