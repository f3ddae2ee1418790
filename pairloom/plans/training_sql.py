"""IBM Model 1 word alignment in DuckDB SQL, with one row per word pair occurrence."""

from pairloom.plans.preparation_sql import MEDICAL_PAIRS
from pairloom.plans.text_sql import lower_tokens

_EPOCHS = (1, 2, 3, 4, 5)


def _build_epoch_cte(number: int) -> str:
    return f"""
    t{number} AS (
        SELECT en_word, ko_word, sum(share) / sum(sum(share)) OVER (PARTITION BY en_word) AS probability
        FROM (SELECT en_word, ko_word, probability / sum(probability) OVER (PARTITION BY pair_id, ko_pos) AS share
              FROM links JOIN t{number - 1} USING (en_word, ko_word) WHERE split = 'train')
        GROUP BY en_word, ko_word
    )"""


def _build_loss_query(number: int) -> str:
    return f"""
    SELECT {number} AS epoch, split, count(*) AS n_words, avg(-ln(greatest(likelihood, 1e-9))) AS loss
    FROM (SELECT split, avg(coalesce(probability, 0)) AS likelihood
          FROM links LEFT JOIN t{number} USING (en_word, ko_word) GROUP BY split, pair_id, ko_pos)
    GROUP BY split
    """


_TRAINING_CTES = f"""
WITH links AS (
        SELECT pair_id, split, ko_pos, ko_word, unnest(en_words) AS en_word
        FROM (SELECT pair_id, split, en_words, unnest(ko_words) AS ko_word, generate_subscripts(ko_words, 1) AS ko_pos
              FROM (SELECT pair_id, split, {lower_tokens("input")} AS en_words, {lower_tokens("output")} AS ko_words
                    FROM ({MEDICAL_PAIRS})))
    ),
    t0 AS (SELECT DISTINCT en_word, ko_word, 1::DOUBLE AS probability FROM links),
    {",".join(map(_build_epoch_cte, _EPOCHS))}
"""

WORD_TRANSLATIONS = f"{_TRAINING_CTES} SELECT * FROM t5 WHERE probability >= 0.15"

LOSS_BY_EPOCH = f"{_TRAINING_CTES} {'UNION ALL'.join(map(_build_loss_query, _EPOCHS))}"
