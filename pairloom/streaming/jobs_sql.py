"""DuckDB SQL equivalents of the streaming jobs' final results, excluding jobs that need the vocabulary or a model."""

from pairloom.plans.evaluation_sql import BLEU, WITH_SCORED_ROWS
from pairloom.plans.preparation_sql import PROCESSED_MEDICAL_PAIRS
from pairloom.plans.review_sql import HAS_COMMENTARY, HAS_NUMBER_MISMATCH

PROCESSED_TRAINING_PAIRS = PROCESSED_MEDICAL_PAIRS

SCORES_OF_LATEST_ROWS = f"""
{WITH_SCORED_ROWS}
SELECT system, count(*) AS n_pairs, {BLEU} AS bleu, avg(meteor) AS meteor FROM latest GROUP BY system
"""

DAILY_ERRORS = f"""
SELECT system, make_timestamp(epoch_us(finished_at))::DATE AS day, count(*) AS n_outputs,
       count(*) FILTER (coalesce(translated, '') = '') AS n_empty,
       count(*) FILTER ({HAS_COMMENTARY}) AS n_commentary,
       count(*) FILTER ({HAS_NUMBER_MISMATCH}) AS n_number_drift
FROM system_outputs GROUP BY ALL
"""
