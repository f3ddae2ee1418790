"""DuckDB reference queries for the scoring jobs, built from token-level joins and aggregations."""

from pairloom.plans.text_sql import LATEST_OUTPUTS, lower_tokens, tokens

METRIC_TOKENS = f"""
SELECT output_id, {tokens("translated")} AS hyp_tokens, {tokens("output")} AS ref_tokens FROM system_outputs
"""


def build_bleu_ctes(source: str) -> str:
    """Build CTEs ending in ``bleu_rows``: the rows of ``source`` that have a reference, with their n-gram counts."""
    return f"""
    sides AS (
        SELECT output_id, true AS is_hyp, {tokens("translated")} AS words FROM {source} WHERE output IS NOT NULL
        UNION ALL
        SELECT output_id, false, {tokens("output")} FROM {source} WHERE output IS NOT NULL
    ),
    gram_counts AS (
        SELECT output_id, n, gram, count(*) FILTER (is_hyp) AS in_hyp, count(*) FILTER (NOT is_hyp) AS in_ref
        FROM (SELECT output_id, is_hyp, n,
                     unnest(list_transform(range(len(words) - n + 1), lambda i: words[i + 1:i + n])) AS gram
              FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM sides))
        GROUP BY ALL
    ),
    ngram_rows AS (
        SELECT output_id, n, coalesce(sum(least(in_hyp, in_ref)), 0)::BIGINT AS matches,
               coalesce(sum(in_hyp), 0)::BIGINT AS hyp_ngrams, coalesce(sum(in_ref), 0)::BIGINT AS ref_ngrams
        FROM (SELECT output_id, unnest([1, 2, 3, 4]) AS n FROM sides WHERE is_hyp)
        LEFT JOIN gram_counts USING (output_id, n)
        GROUP BY ALL
    ),
    bleu_rows AS (
        SELECT * FROM {source}
        JOIN (SELECT output_id, list(matches ORDER BY n) AS m, list(hyp_ngrams ORDER BY n) AS t, max(ref_ngrams) AS r
              FROM ngram_rows GROUP BY output_id) USING (output_id)
    )"""


def _precision(n: int) -> str:
    return f"coalesce(sum(m[{n}]) / nullif(sum(t[{n}]), 0), 0)"


def _build_key_match_sql(stage: str, words_table: str, key: str) -> str:
    """Build SQL that matches the k-th last occurrence of a key in the hypothesis to the k-th last in the reference."""
    return f"""
    SELECT output_id, max(pos) FILTER (is_hyp) AS hyp_pos, max(pos) FILTER (NOT is_hyp) AS ref_pos, '{stage}' AS stage
    FROM (SELECT *, row_number() OVER (PARTITION BY output_id, is_hyp, {key} ORDER BY pos DESC) AS k FROM {words_table})
    GROUP BY output_id, {key}, k HAVING count(*) = 2
    """


def _build_unmatched_words_sql(words_table: str, matches_table: str) -> str:
    return f"""
    SELECT * FROM {words_table}
    ANTI JOIN (SELECT output_id, unnest([true, false]) AS is_hyp, unnest([hyp_pos, ref_pos]) AS pos FROM {matches_table})
    USING (output_id, is_hyp, pos)
    """


def _build_meteor_rows_sql(matches_table: str) -> str:
    return f"""
    SELECT output_id, hyp_len, ref_len, coalesce(n_matches, 0)::INT AS matches, coalesce(n_chunks, 0)::INT AS chunks,
           coalesce(n_matches / (0.9::DOUBLE * ref_len + 0.1::DOUBLE * hyp_len)
                    * (1 - 0.5 * pow(n_chunks / n_matches, 3)), 0) AS meteor
    FROM (SELECT output_id, len({tokens("translated")})::INT AS hyp_len, len({tokens("output")})::INT AS ref_len
          FROM system_outputs WHERE output IS NOT NULL)
    LEFT JOIN (
        SELECT this.output_id, count(*) AS n_matches, count(*) - count(prior.hyp_pos) AS n_chunks
        FROM {matches_table} AS this
        LEFT JOIN {matches_table} AS prior
          ON prior.output_id = this.output_id AND prior.hyp_pos = this.hyp_pos - 1 AND prior.ref_pos = this.ref_pos - 1
        GROUP BY ALL) USING (output_id)
    """


_BREVITY_PENALTY = (
    "CASE WHEN sum(t[1]) = 0 THEN 0 ELSE least(1, exp(1 - sum(r) / sum(t[1]))) END"
)

# Aggregate expression over ``bleu_rows``.
BLEU = (
    f"{_BREVITY_PENALTY} * pow({' * '.join(_precision(n) for n in (1, 2, 3, 4))}, 0.25)"
)

# The synonym stage greedily takes each row's highest (hypothesis, reference) position pair and drops conflicting ones.
_ALIGNMENT_CTES = f"""
    words AS (
        SELECT output_id, is_hyp, pos, word, coalesce(stem, word) AS stem
        FROM (SELECT output_id, is_hyp, unnest(list) AS word, (generate_subscripts(list, 1) - 1)::INT AS pos
              FROM (SELECT output_id, true AS is_hyp, {lower_tokens("translated")} AS list FROM system_outputs
                    UNION ALL
                    SELECT output_id, false, {lower_tokens("output")} FROM system_outputs))
        LEFT JOIN word_stems USING (word)
    ),
    exact_matches AS ({_build_key_match_sql("exact", "words", "word")}),
    after_exact AS ({_build_unmatched_words_sql("words", "exact_matches")}),
    stem_matches AS ({_build_key_match_sql("stem", "after_exact", "stem")}),
    after_stems AS ({_build_unmatched_words_sql("after_exact", "stem_matches")}),
    candidates(output_id, open) AS (
        SELECT hyp.output_id, list_reverse_sort(list([hyp.pos, ref.pos]))
        FROM after_stems AS hyp
        JOIN word_synonyms USING (stem)
        JOIN after_stems AS ref ON ref.output_id = hyp.output_id AND ref.stem = synonym
        WHERE hyp.is_hyp AND NOT ref.is_hyp
        GROUP BY hyp.output_id
        UNION ALL
        SELECT output_id, list_filter(open, lambda other: other[1] <> open[1][1] AND other[2] <> open[1][2])
        FROM candidates WHERE len(open) > 0
    ),
    alignment AS (
        SELECT * FROM exact_matches
        UNION ALL SELECT * FROM stem_matches
        UNION ALL SELECT output_id, open[1][1], open[1][2], 'synonym' FROM candidates WHERE len(open) > 0
    ),
    meteor_rows AS ({_build_meteor_rows_sql("alignment")})
"""

# ``scored`` holds every row with a reference, ``latest`` excludes rows superseded by a rerun, and ``paired`` joins each
# latest row to the base model's row for the same pair.
WITH_SCORED_ROWS = f"""
WITH RECURSIVE {_ALIGNMENT_CTES}, {build_bleu_ctes("system_outputs")},
    scored AS (SELECT * FROM bleu_rows JOIN meteor_rows USING (output_id)),
    latest AS (SELECT * FROM scored SEMI JOIN ({LATEST_OUTPUTS}) USING (output_id)),
    paired AS (
        SELECT own.*, base.output_id AS base_id, base.meteor AS base_meteor, base.translated AS base_translated
        FROM latest AS own JOIN latest AS base USING (pair_id)
        WHERE own.system <> 'base' AND base.system = 'base'
    )
"""

NGRAM_COUNTS = f"WITH {build_bleu_ctes('system_outputs')} SELECT * FROM ngram_rows"

BLEU_BY_SYSTEM = f"""
WITH {build_bleu_ctes("system_outputs")}
SELECT system, {BLEU} AS bleu, {", ".join(f"{_precision(n)} AS p{n}" for n in (1, 2, 3, 4))},
       {_BREVITY_PENALTY} AS brevity_penalty, sum(t[1]) / nullif(sum(r), 0) AS length_ratio,
       sum(t[1])::BIGINT AS translation_length, sum(r)::BIGINT AS reference_length
FROM bleu_rows GROUP BY system
"""

WORD_ALIGNMENT = f"WITH RECURSIVE {_ALIGNMENT_CTES} SELECT * FROM alignment"

METEOR_BY_ROW = f"WITH RECURSIVE {_ALIGNMENT_CTES} SELECT * FROM meteor_rows"

METEOR_BY_SYSTEM = f"""
WITH RECURSIVE {_ALIGNMENT_CTES}, exact_rows AS ({_build_meteor_rows_sql("exact_matches")}),
    stem_rows AS ({_build_meteor_rows_sql("stem_matches")})
SELECT system, count(*) AS n_scored, sum(exact_rows.matches)::BIGINT AS exact_matches,
       sum(stem_rows.matches)::BIGINT AS stem_matches,
       sum(meteor_rows.matches - exact_rows.matches - stem_rows.matches)::BIGINT AS synonym_matches,
       avg(meteor_rows.meteor) AS meteor, avg(exact_rows.meteor) AS meteor_exact
FROM system_outputs
JOIN meteor_rows USING (output_id) JOIN exact_rows USING (output_id) JOIN stem_rows USING (output_id)
GROUP BY system
"""

SCORES_BY_SYSTEM = f"""
{WITH_SCORED_ROWS}
SELECT system, n_scored, n_skipped, bleu, meteor
FROM (SELECT system, count(output) AS n_scored, count(*) - count(output) AS n_skipped FROM system_outputs GROUP BY ALL)
LEFT JOIN (SELECT system, {BLEU} AS bleu, avg(meteor) AS meteor FROM scored GROUP BY system) USING (system)
"""

SCORES_BY_SECTION = f"""
{WITH_SCORED_ROWS}
SELECT system, section, count(*) AS n_scored, {BLEU} AS bleu, avg(meteor) AS meteor
FROM scored LEFT JOIN test_corpus USING (pair_id) GROUP BY system, section
"""

SCORES_BY_LENGTH = f"""
{WITH_SCORED_ROWS}
SELECT system, min_chars, count(*) AS n_scored, {BLEU} AS bleu, avg(meteor) AS meteor,
       sum(t[1]) / nullif(sum(r), 0) AS length_ratio
FROM (SELECT *, list_max(list_filter([0, 50, 100, 200, 400], lambda bound: bound <= coalesce(length(input), 0)))
                    AS min_chars
      FROM scored)
GROUP BY system, min_chars
"""

GAINS_OVER_BASE = f"""
{WITH_SCORED_ROWS}
SELECT system, n_pairs, bleu, base_bleu, bleu - base_bleu AS bleu_gain,
       meteor, base_meteor, meteor - base_meteor AS meteor_gain
FROM (SELECT system, count(*) AS n_pairs, 100 * {BLEU} AS bleu, 100 * avg(meteor) AS meteor FROM paired GROUP BY system)
JOIN (SELECT links.system, 100 * {BLEU} AS base_bleu, 100 * avg(meteor) AS base_meteor
      FROM (SELECT system, base_id FROM paired) AS links JOIN scored ON output_id = base_id
      GROUP BY links.system) USING (system)
"""

WINS_AND_LOSSES = f"""
{WITH_SCORED_ROWS}
SELECT system, count(*) AS n_pairs, count(*) FILTER (meteor - base_meteor > 1e-9) AS wins,
       count(*) FILTER (abs(meteor - base_meteor) <= 1e-9) AS ties,
       count(*) FILTER (base_meteor - meteor > 1e-9) AS losses
FROM paired GROUP BY system
"""

WORST_REGRESSIONS = f"""
{WITH_SCORED_ROWS}
SELECT (row_number() OVER (ORDER BY round(base_meteor - meteor, 9) DESC, pair_id))::INT AS place, pair_id, input,
       base_translated AS base, translated AS tuned, base_meteor, meteor AS tuned_meteor
FROM paired WHERE system = 'tuned' AND round(base_meteor - meteor, 9) > 0
QUALIFY place <= 100
"""

MOST_MISSED_NGRAMS = f"""
WITH {build_bleu_ctes("system_outputs")},
    totals AS (
        SELECT system, n, array_to_string(gram, ' ') AS gram, sum(greatest(in_ref - in_hyp, 0))::BIGINT AS missed,
               sum(in_ref)::BIGINT AS ref_count
        FROM gram_counts JOIN system_outputs USING (output_id) WHERE n <= 2 GROUP BY ALL
    )
SELECT system, n, (row_number() OVER (PARTITION BY system, n ORDER BY missed DESC, gram))::INT AS place,
       gram, missed, ref_count
FROM totals WHERE missed > 0 QUALIFY place <= 50
"""
