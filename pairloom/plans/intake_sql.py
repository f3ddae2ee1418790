"""DuckDB reference queries for the CSV ingestion jobs. They assume well-formed files."""

from pairloom.plans.preparation_sql import MEDICAL_PAIRS
from pairloom.plans.text_sql import filled, normalized


def _build_parsed_files_sql(table: str) -> str:
    """Build SQL that parses each file's ``header`` and ``body`` into lists of unquoted fields."""
    return rf"""
    SELECT file_id, split, coalesce(records[1], []) AS header, records[2:] AS body
    FROM (
        SELECT file_id, split,
               list_transform(
                   regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+'),
                   lambda line: list_transform(
                       regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
                       lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))) AS records
        FROM {table})
    """


def _build_valid_records_sql(table: str, columns: list[str]) -> str:
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in columns
    )
    return f"""
    SELECT file_id, split, record_no, {select_list}
    FROM (SELECT file_id, split, header, unnest(body) AS fields, generate_subscripts(body, 1) AS record_no
          FROM ({_build_parsed_files_sql(table)}))
    WHERE list_has_all(header, {columns}) AND len(fields) = len(header)
    """


CORPUS_RECORDS = _build_valid_records_sql("corpus_files", ["domain", "en", "ko"])

PAIR_RECORDS = _build_valid_records_sql("pair_files", ["input", "output"])

FILE_ERRORS = f"""
WITH counted AS (
    SELECT file_id, header,
           list_filter(['domain', 'en', 'ko'], lambda name: NOT list_contains(header, name)) AS missing_columns,
           len(body) AS n_records,
           len(list_filter(body, lambda fields: len(fields) <> len(header))) AS n_ragged,
           len(list_filter(body, lambda fields: len(fields) = len(header) AND '' IN (
               fields[list_position(header, 'domain')],
               fields[list_position(header, 'en')],
               fields[list_position(header, 'ko')]))) AS n_with_gaps
    FROM ({_build_parsed_files_sql("corpus_files")})
)
SELECT file_id,
       CASE WHEN len(header) = 0 THEN 'empty' WHEN len(missing_columns) > 0 THEN 'missing_column'
            WHEN n_ragged > 0 THEN 'ragged' ELSE 'ok' END AS status,
       missing_columns, n_records, n_ragged, if(len(missing_columns) > 0, 0, n_with_gaps) AS n_incomplete
FROM counted
"""

DELIVERED_MEDICAL_PAIRS = f"""
SELECT file_id, split, en AS input, ko AS output FROM ({CORPUS_RECORDS}) WHERE contains(domain, '의학')
"""

NORMALIZED_DELIVERED_PAIRS = f"""
SELECT file_id, split, {normalized(filled("input"))} AS input, {normalized(filled("output"))} AS output
FROM ({PAIR_RECORDS})
"""

STORE_WITH_NEW_VALIDATION = f"""
SELECT split, nullif(input, '') AS input, nullif(output, '') AS output FROM ({MEDICAL_PAIRS}) WHERE split = 'train'
UNION ALL
SELECT split, input, output FROM ({DELIVERED_MEDICAL_PAIRS}) WHERE split = 'validation'
"""

NOTES_AFTER_CSV = """
SELECT note_id, patient_id, nullif(category, '') AS category, charted_at, nullif(text, '') AS text FROM clinical_notes
"""
