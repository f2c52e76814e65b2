"""DuckDB reference SQL that gives the expected results of the source queries in tests."""

from voxmart.functions.sql import TYPED_BACKLOG, nonblank_metadata_value

NORMALIZED_SURVEYS = f"""
SELECT row_id, 'Csv' AS source_type, 'InternalSurveyCsv' AS source_name, survey_id AS external_id,
       participant AS author_name, comment AS content, typed_score AS score, typed_time AS source_created_at,
       CAST(typed_time AT TIME ZONE 'UTC' AS DATE) AS event_date, area, channel
FROM {TYPED_BACKLOG}
WHERE typed_score IS NOT NULL AND typed_time IS NOT NULL
"""

REJECTED_SURVEY_VALUES = f"""
SELECT row_id, 'score' AS column_name, raw_score AS raw_value,
       CASE WHEN score = '' THEN 'missing' WHEN is_number THEN 'too_large' ELSE 'unreadable' END AS reason
FROM {TYPED_BACKLOG} WHERE typed_score IS NULL
UNION ALL
SELECT row_id, 'created_at', raw_created_at, CASE WHEN created_at = '' THEN 'missing' ELSE 'unreadable' END
FROM {TYPED_BACKLOG} WHERE typed_time IS NULL
"""

DUPLICATE_FILES = """
SELECT file_id, run_at, file_name, min(file_id) OVER (PARTITION BY content) AS first_file_id
FROM survey_files WHERE content IS NOT NULL QUALIFY file_id > first_file_id
"""

POST_REQUESTS = f"""
SELECT DISTINCT {nonblank_metadata_value("postId")} AS post_id, 'comments?postId=' || post_id AS endpoint,
       'https://foro0.opiniones.example/v2/' || endpoint AS url, 'GET' AS method, 30 AS timeout_seconds,
       'voxmart' AS user_agent
FROM staged_feedback
WHERE source_name = 'RestApiComments' AND regexp_full_match(post_id, '[0-9]+')
"""
