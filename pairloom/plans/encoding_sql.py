"""DuckDB reference queries for the prompt jobs. Jobs that require the vocabulary have no SQL equivalent."""

from pairloom.plans.preparation_sql import MEDICAL_PAIRS, PROCESSED_MEDICAL_PAIRS
from pairloom.plans.text_sql import normalized

PROMPT = """
'<med_translation>' || chr(10) || '<en_to_ko>' || chr(10)
    || '<source_text> ' || input || ' </source_text>' || chr(10)
    || '<target_text> ' || output || ' </target_text>' || chr(10) || '<end_translation>'
"""

SYSTEM_TURN = """
'Translate into one formal Korean sentence. Keep numbers, units and terms exact. Invent nothing.'
    || chr(10) || 'English: ' || text
"""

MESSAGES = f"[{{'role': 'system', 'content': {SYSTEM_TURN}}}, {{'role': 'user', 'content': 'Korean:'}}]"

PROMPT_DATASET = f"SELECT *, {PROMPT} AS prompt FROM ({PROCESSED_MEDICAL_PAIRS})"

TRAINABLE_PROMPTS = f"""
SELECT *, {PROMPT} AS prompt
FROM (SELECT pair_id, split, {normalized("input")} AS input, {normalized("output")} AS output FROM ({MEDICAL_PAIRS}))
WHERE length(input) > 10 AND length(output) > 10
"""

SECOND_PROMPTS = f"""
SELECT split, pair_id, input, output, prompt FROM ({PROMPT_DATASET})
QUALIFY row_number() OVER (PARTITION BY split ORDER BY pair_id) = 2
"""

NOTE_MESSAGES = f"""
SELECT note_id, {MESSAGES} AS messages FROM (SELECT DISTINCT note_id, text FROM clinical_notes WHERE text IS NOT NULL)
"""

RENDERED_CONVERSATIONS = """
SELECT conv_id, count(*)::INT AS n_turns,
       string_agg('<|start_turn|>' || role || chr(10) || text || '<|eot_id|>', '' ORDER BY turn NULLS LAST, role, text)
           || '<|start_turn|>assistant' || chr(10) AS rendered
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
GROUP BY conv_id
"""
