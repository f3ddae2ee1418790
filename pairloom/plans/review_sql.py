"""DuckDB SQL equivalents of the translation quality checks."""

from pairloom.plans.evaluation_sql import BLEU, build_bleu_ctes
from pairloom.plans.text_sql import (
    LATEST_OUTPUTS,
    WHITESPACE_CHARS,
    normalized,
    split_words,
)

# Match both cases explicitly, because DuckDB's case-insensitive matching also folds non-ASCII characters.
_COMMENTARY_PATTERN = "".join(
    f"[{c}{c.upper()}]" if c.islower() else c for c in "translation note|note:|참고:"
)
_ENDING_IN_BIEUP = "".join(map(chr, range(ord("갑"), ord("힣") + 1, 28)))
_UNITS = "('%', 'mm', 'cm', 'm', 'mcg', 'mg', 'g', 'kg', 'mL', 'ml', 'L', 'mmHg')"


def _build_quantities_sql(text: str) -> str:
    """Build SQL for a list of (number, unit) structs. A number's suffix counts only if it fully matches a known unit."""
    pattern = "'([0-9]+(?:[.,][0-9]+)*) *(%|[A-Za-z]*)'"
    suffix = f"regexp_extract(found, {pattern}, 2)"
    return f"""list_transform(regexp_extract_all(coalesce({text}, ''), {pattern}), lambda found: {{
        'number': replace(regexp_extract(found, {pattern}, 1), ',', ''),
        'unit': if({suffix} IN {_UNITS}, {suffix}, '')}})"""


def _build_sorted_quantities_sql(text: str, element_expr: str) -> str:
    return f"list_sort(list_transform({_build_quantities_sql(text)}, lambda quantity: {element_expr}))"


def _build_single_numbers_sql(text: str) -> str:
    return f"""
    SELECT output_id, system, number, max(unit) AS unit
    FROM (SELECT output_id, system, unnest({_build_quantities_sql(text)}, recursive := true) FROM system_outputs)
    GROUP BY ALL HAVING count(*) = 1
    """


HAS_COMMENTARY = f"coalesce(regexp_matches(translated, '{_COMMENTARY_PATTERN}'), false)"
HAS_NUMBER_MISMATCH = f"{_build_sorted_quantities_sql('input', 'quantity.number')} <> {_build_sorted_quantities_sql('translated', 'quantity.number')}"

_LAST_HANGUL_RUN = "regexp_extract_all(translated, '[가-힣]+')[-1]"
_REGISTER = f"""
CASE WHEN regexp_matches({_LAST_HANGUL_RUN}, '(요|[{_ENDING_IN_BIEUP}]니[다까])$') THEN 'polite'
     WHEN ends_with({_LAST_HANGUL_RUN}, '다') THEN 'plain' ELSE 'other' END
"""
_ENGLISH_WORDS = """
SELECT DISTINCT output_id, lower(word) AS term
FROM (SELECT output_id, unnest(regexp_extract_all(input, '[A-Za-z]+')) AS word FROM system_outputs)
"""
_GLOSSARY_TRANSLATIONS = "SELECT term, korean AS rendering FROM glossary UNION SELECT term, unnest(variants) FROM glossary"

TRANSLATIONS_SIDE_BY_SIDE = f"""
SELECT pair_id, eng AS input, kor AS output,
       max(translated) FILTER (system = 'base') AS base,
       max(translated) FILTER (system = 'tuned') AS tuned,
       max(translated) FILTER (system = 'tuned_early') AS tuned_early,
       max(translated) FILTER (system = 'tuned_greedy') AS tuned_greedy
FROM test_corpus LEFT JOIN ({LATEST_OUTPUTS}) USING (pair_id) GROUP BY pair_id, eng, kor
"""

QUANTITY_MISMATCHES = f"""
SELECT output_id, {_build_sorted_quantities_sql("input", "quantity.number || quantity.unit")} AS source_quantities,
       {_build_sorted_quantities_sql("translated", "quantity.number || quantity.unit")} AS translated_quantities,
       source_quantities <> translated_quantities AS drift, {HAS_NUMBER_MISMATCH} AS number_drift
FROM system_outputs
"""

UNIT_CHANGES = f"""
SELECT system, source.unit AS source_unit, translation.unit AS translated_unit, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY system, source.unit) AS share
FROM ({_build_single_numbers_sql("input")}) AS source
JOIN ({_build_single_numbers_sql("translated")}) AS translation USING (output_id, system, number)
WHERE source.unit <> '' GROUP BY system, source.unit, translation.unit
"""

COMMENTARY_FLAGS = f"""
SELECT output_id, system, {HAS_COMMENTARY} AS has_commentary,
       if(has_commentary,
          regexp_replace(regexp_extract(translated, '(?s)^(.*?)(?:{_COMMENTARY_PATTERN})', 1), '[({WHITESPACE_CHARS}]+$', ''),
          translated) AS translation_only
FROM system_outputs
"""

BLEU_WITHOUT_COMMENTARY = f"""
WITH trimmed AS (
    SELECT output_id, system, output, has_commentary, translation_only AS translated
    FROM system_outputs JOIN ({COMMENTARY_FLAGS}) USING (output_id, system)
)
SELECT system, n_scored, commentary_share, bleu, bleu_trimmed
FROM (WITH {build_bleu_ctes("system_outputs")} SELECT system, {BLEU} AS bleu FROM bleu_rows GROUP BY system)
JOIN (WITH {build_bleu_ctes("trimmed")}
      SELECT system, count(*) AS n_scored, avg(has_commentary::INT) AS commentary_share, {BLEU} AS bleu_trimmed
      FROM bleu_rows GROUP BY system) USING (system)
"""

REGISTER_SHARES = f"""
SELECT system, register, count(*) AS n_outputs, count(*) / sum(count(*)) OVER (PARTITION BY system) AS share
FROM (SELECT system, {_REGISTER} AS register FROM system_outputs) GROUP BY system, register
"""

REGISTER_SHIFTS = f"""
WITH registers AS (SELECT pair_id, system, {_REGISTER} AS register FROM ({LATEST_OUTPUTS}))
SELECT base.register AS base_register, tuned.register AS tuned_register, count(*) AS n_pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY base.register) AS share
FROM registers AS base JOIN registers AS tuned USING (pair_id)
WHERE base.system = 'base' AND tuned.system = 'tuned' GROUP BY base.register, tuned.register
"""

SENTENCE_FORM = rf"""
WITH pieces AS (
    SELECT output_id, coalesce(translated, '') AS text, {split_words("translated")} AS words,
           list_transform(range(len(words) - 2), lambda i: words[i + 1:i + 3]) AS triples,
           string_split(regexp_replace(text, '([.?!])([{WHITESPACE_CHARS}])', '\1' || chr(10) || '\2', 'g'), chr(10)) AS cuts
    FROM system_outputs
)
SELECT output_id, regexp_matches(text, '[가-힣]') AS has_korean,
       len(list_filter(cuts, lambda piece: regexp_matches(piece, '[^{WHITESPACE_CHARS}]')))::INT AS n_sentences,
       list_unique(triples) < len(triples) AS has_repeat, has_korean AND n_sentences = 1 AND NOT has_repeat AS passes
FROM pieces
"""

TERM_ACCURACY = f"""
SELECT system, term, count(DISTINCT output_id) AS n_mentions,
       count(DISTINCT output_id) FILTER (rendering <> '' AND contains(translated, rendering)) AS n_rendered,
       n_rendered / n_mentions AS accuracy
FROM ({_ENGLISH_WORDS}) JOIN ({_GLOSSARY_TRANSLATIONS}) USING (term) JOIN system_outputs USING (output_id)
GROUP BY system, term
"""

HALLUCINATED_TERMS = f"""
WITH runs AS (SELECT output_id, unnest(regexp_extract_all(translated, '[가-힣]+')) AS word FROM system_outputs),
    unexplained AS (
        SELECT * FROM (SELECT * FROM runs UNION SELECT output_id, stem FROM runs JOIN word_stems USING (word))
        WHERE word IN (SELECT rendering FROM ({_GLOSSARY_TRANSLATIONS}))
        EXCEPT
        SELECT output_id, rendering FROM ({_ENGLISH_WORDS}) JOIN ({_GLOSSARY_TRANSLATIONS}) USING (term)
    )
SELECT output_id, coalesce(list(word ORDER BY word) FILTER (word IS NOT NULL), []) AS invented,
       count(word) > 0 AS has_invented
FROM system_outputs LEFT JOIN unexplained USING (output_id) GROUP BY output_id
"""

TRANSLATION_DIVERSITY = f"""
WITH variants AS (
    SELECT system, {normalized("input")} AS source, {normalized("translated")} AS answer, count(*) AS n
    FROM system_outputs WHERE input IS NOT NULL AND translated IS NOT NULL GROUP BY ALL
)
SELECT system, source AS input, sum(n)::BIGINT AS n_outputs, count(*) AS n_variants,
       first(answer ORDER BY n DESC, answer) AS top_translation, max(n) / sum(n) AS top_share
FROM variants GROUP BY system, source HAVING sum(n) >= 2
"""
