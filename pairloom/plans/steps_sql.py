"""DuckDB SQL equivalents of the individual pipeline steps, except those that require the vocabulary or a model."""

from collections.abc import Callable

from pairloom.plans import text_sql
from pairloom.plans.encoding_sql import MESSAGES, PROMPT, SYSTEM_TURN
from pairloom.plans.translation_sql import TRUNCATED_GENERATIONS


def _transform_pair_columns(transform: Callable[[str], str]) -> str:
    return f"SELECT pair_id, {transform('en')} AS input, {transform('ko')} AS output FROM tech_corpus"


_TEST_SOURCES = "(SELECT pair_id, eng AS text FROM test_corpus)"

TEST_SET = "SELECT * FROM test_corpus"
TRAINING_SPLITS = "SELECT * FROM tech_corpus WHERE split IN ('train', 'validation')"
PAIRS_BY_SPLIT = "SELECT pair_id, split, en AS input, ko AS output FROM tech_corpus"
MEDICAL_ROWS = "SELECT * FROM tech_corpus WHERE contains(domain, '의학')"
LANGUAGE_COLUMNS = "SELECT pair_id, en, ko FROM tech_corpus"
RENAMED_TEST_SET = (
    "SELECT pair_id, kor AS output, eng AS input, section FROM test_corpus"
)
COMPLETE_PAIRS = "SELECT pair_id, en AS input, ko AS output FROM tech_corpus WHERE en IS NOT NULL AND ko IS NOT NULL"
LENGTH_FILTERED_PAIRS = f"{COMPLETE_PAIRS} AND length(en) > 10 AND length(ko) > 10"
CLEANSED_COUNTS = """
SELECT split, count(*) AS n_pairs FROM tech_corpus WHERE length(en) > 10 AND length(ko) > 10 GROUP BY split
"""

FILLED_PAIRS = _transform_pair_columns(text_sql.filled)
COLLAPSED_PAIRS = _transform_pair_columns(text_sql.collapsed)
STRAIGHT_QUOTED_PAIRS = _transform_pair_columns(text_sql.straight_quotes)
STRIPPED_PAIRS = _transform_pair_columns(text_sql.stripped)
NORMALIZED_PAIRS = _transform_pair_columns(text_sql.normalized)

PAIRS_WITH_PROMPTS = f"SELECT *, {PROMPT} AS prompt FROM ({COMPLETE_PAIRS})"
PROMPTS_ONLY = f"SELECT pair_id, prompt FROM ({PAIRS_WITH_PROMPTS})"
SYSTEM_TURNS = f"SELECT pair_id, {SYSTEM_TURN} AS prompt FROM {_TEST_SOURCES}"
TEST_MESSAGES = f"SELECT pair_id, {MESSAGES} AS messages FROM {_TEST_SOURCES} WHERE text IS NOT NULL"

IDS_AFTER_PROMPT = "SELECT generation_id, token_ids[prompt_len::BIGINT + 1:] AS generated_ids FROM generations"
IDS_BEFORE_TERMINATOR = f"SELECT generation_id, new_ids FROM ({TRUNCATED_GENERATIONS})"
SCORING_PAIRS = "SELECT output_id, translated, output FROM system_outputs"
