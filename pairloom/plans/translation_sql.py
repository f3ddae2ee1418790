"""DuckDB SQL equivalents of the translation jobs, except those that need the vocabulary or a model."""

from pairloom.plans.text_sql import LATEST_OUTPUTS

TEST_SET_WITH_TRANSLATIONS = f"""
SELECT pair_id, kor, eng, section, output_id, translated
FROM test_corpus LEFT JOIN (SELECT * FROM ({LATEST_OUTPUTS}) WHERE system = 'tuned') USING (pair_id)
"""

LATEST_TRANSLATIONS = f"SELECT pair_id, system, output_id, translated, finished_at FROM ({LATEST_OUTPUTS})"

TRUNCATED_GENERATIONS = """
SELECT *, if(stop IS NULL, kept, kept[:stop - 1]) AS new_ids
FROM (SELECT *, list_position(list_transform(kept, lambda id: id IN (50256, 50257)), true) AS stop
      FROM (SELECT *, token_ids[prompt_len::BIGINT + 1:prompt_len::BIGINT + 1024] AS kept FROM generations))
"""

GENERATION_TOTALS = f"""
SELECT system,
       CASE WHEN token_ids IS NULL THEN 'failed' WHEN kept[stop] = 50256 THEN 'eos'
            WHEN kept[stop] = 50257 THEN 'end_of_turn' WHEN len(kept) = 1024 THEN 'length'
            ELSE 'incomplete' END AS stop_reason,
       count(*) AS n_calls, sum(prompt_len)::BIGINT AS prompt_tokens,
       coalesce(sum(len(new_ids)), 0)::BIGINT AS new_tokens,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) FILTER (started_at <= finished_at) AS mean_seconds
FROM (SELECT DISTINCT * FROM ({TRUNCATED_GENERATIONS}))
GROUP BY ALL
"""
