"""DuckDB SQL equivalents of the preparation jobs."""

from pairloom.plans.text_sql import filled, normalized

MEDICAL_PAIRS = """
SELECT pair_id, split, en AS input, ko AS output FROM tech_corpus
WHERE split IN ('train', 'validation') AND contains(domain, '의학')
"""

TEST_PAIRS = "SELECT pair_id, eng AS input, kor AS output FROM test_corpus"

_PROCESSED_SIDES = (
    f"{normalized(filled('input'))} AS input, {normalized(filled('output'))} AS output"
)

PROCESSED_MEDICAL_PAIRS = (
    f"SELECT pair_id, split, {_PROCESSED_SIDES} FROM ({MEDICAL_PAIRS})"
)

PROCESSED_SPLITS = f"""
SELECT split, pair_id, {_PROCESSED_SIDES}
FROM ({MEDICAL_PAIRS} UNION ALL SELECT pair_id, 'test', eng, kor FROM test_corpus)
"""

CLEANSED_PAIRS = (
    f"SELECT * FROM ({MEDICAL_PAIRS}) WHERE length(input) > 10 AND length(output) > 10"
)

PAIRS_WITHIN_LENGTH = f"SELECT * FROM ({MEDICAL_PAIRS}) WHERE length(input) <= 200 AND length(output) <= 200"

UNQUOTED_PAIRS = """
SELECT pair_id, trim(en, '"') AS input_ends, trim(ko, '"') AS output_ends,
       replace(en, '"', '') AS input_all, replace(ko, '"', '') AS output_all
FROM tech_corpus
"""

COMBINED_CORPUS = f"""
SELECT 'tech' AS origin, pair_id, input, output FROM ({MEDICAL_PAIRS}) WHERE split = 'train'
UNION ALL
SELECT 'radiology', pair_id, eng, kor FROM test_corpus
"""

FUNNEL_BY_SOURCE = f"""
WITH flagged AS (
    SELECT source_id, length({normalized("en")}) AS chars,
           contains(domain, '의학') AS medical,
           medical AND en IS NOT NULL AND ko IS NOT NULL AS complete,
           complete AND chars > 10 AND length({normalized("ko")}) > 10 AS kept
    FROM tech_corpus WHERE split IN ('train', 'validation')
)
SELECT source_id, count(*) AS n_raw, count(*) FILTER (medical) AS n_medical, count(*) FILTER (complete) AS n_complete,
       count(*) FILTER (kept) AS n_kept,
       (list(chars ORDER BY chars) FILTER (kept))[(n_kept + 1) // 2]::INT AS median_input_chars
FROM flagged GROUP BY source_id
"""
