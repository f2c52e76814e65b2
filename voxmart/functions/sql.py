"""The warehouse's rules restated as DuckDB SQL, from which each package's `sql` module is built.

No job runs these statements. They say what a query returns in the plainest way, with no regard
for scale, and the tests compare each query with its statement.
"""


def metadata_value(key: str) -> str:
    """The text under a metadata key, or null."""
    return f"CASE WHEN json_valid(metadata) THEN json_extract_string(metadata, '$.{key}') END"


def nonblank_metadata_value(key: str) -> str:
    """The trimmed text under a metadata key, or null if that is blank."""
    return f"nullif(trim({metadata_value(key)}, ' '), '')"


# Staging with each row's conformed members.
CONFORMED = f"""(
    SELECT *,
           coalesce(nullif(trim(author_name, ' '), ''), 'Autor desconocido') AS author,
           coalesce({nonblank_metadata_value("product")}, {nonblank_metadata_value("area")},
                    'Publicación ' || {nonblank_metadata_value("postId")}, 'No especificado') AS product,
           CAST(source_created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
           CAST(date_trunc('month', extracted_at AT TIME ZONE 'UTC') AS DATE) AS extraction_month
    FROM staged_feedback)"""

# Each record's latest row.
LATEST = f"""(
    SELECT * FROM {CONFORMED}
    QUALIFY 1 = row_number() OVER (PARTITION BY source_name, external_id
                                   ORDER BY extracted_at DESC, staging_id DESC))"""

# The survey backlog, trimmed, with null for a score or time that cannot be typed.
TYPED_BACKLOG = r"""(
    WITH trimmed AS (
        SELECT row_id, score AS raw_score, created_at AS raw_created_at,
               trim(coalesce(COLUMNS(* EXCLUDE (row_id)), ''), ' ')
        FROM survey_rows)
    SELECT *,
           regexp_full_match(score, '[+-]?(\d+\.?\d*|\.\d+)') AS is_number,
           CASE WHEN is_number AND abs(TRY_CAST(score AS DECIMAL(38,2))) <= 999.99
                THEN TRY_CAST(TRY_CAST(score AS DECIMAL(38,2)) AS DECIMAL(5,2)) END AS typed_score,
           CASE WHEN regexp_full_match(created_at,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN TRY_CAST(created_at || CASE WHEN regexp_matches(created_at, 'T.*[Z+-]') THEN '' ELSE 'Z' END
                              AS TIMESTAMPTZ) END AS typed_time
    FROM trimmed AS fields(row_id, raw_score, raw_created_at, survey_id, participant, comment, score, created_at,
                           area, channel))"""
