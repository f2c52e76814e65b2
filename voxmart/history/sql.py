"""DuckDB reference SQL for testing the staging history queries."""

from voxmart.functions.sql import CONFORMED, LATEST, nonblank_metadata_value

_RECORD_WINDOW = (
    "PARTITION BY source_name, external_id ORDER BY extracted_at, staging_id"
)

LATEST_ROWS = f"""
SELECT source_name, external_id, staging_id, author_name, content, score, source_created_at, extracted_at, metadata
FROM {LATEST}
"""

AUTHOR_SPELLINGS = f"""
SELECT raw_name, author AS author_name, staging_rows, count(*) OVER (PARTITION BY author) AS spellings
FROM (SELECT author_name AS raw_name, author, count(*) AS staging_rows FROM {CONFORMED} GROUP BY ALL)
"""

STAGED_PRODUCTS = f"""
SELECT staging_id, product AS product_name,
       CASE WHEN {nonblank_metadata_value("product")} IS NOT NULL THEN 'product'
            WHEN {nonblank_metadata_value("area")} IS NOT NULL THEN 'area'
            WHEN {nonblank_metadata_value("postId")} IS NOT NULL THEN 'postId' ELSE 'none' END AS taken_from
FROM {CONFORMED}
"""

METADATA_PROFILE = """
WITH objects AS (
    SELECT source_name, count(*) OVER (PARTITION BY source_name) AS source_rows,
           CASE WHEN json_valid(metadata) THEN json_transform(metadata, '"MAP(VARCHAR, VARCHAR)"') END AS entries
    FROM staged_feedback),
entries AS (
    SELECT source_name, source_rows, unnest(map_keys(entries)) AS metadata_key, unnest(map_values(entries)) AS text
    FROM objects)
SELECT source_name, metadata_key, count(*) AS rows_with_key, count(*) FILTER (text IS NULL) AS null_values,
       count(*) FILTER (trim(text, ' ') = '') AS blank_values, count(DISTINCT text) AS distinct_values, source_rows
FROM entries GROUP BY source_name, metadata_key, source_rows
"""

AREA_CHANNEL_SCORES = f"""
SELECT area, channel, count(*) AS survey_count, count(score) AS scored_count, avg(score) AS mean_score,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS area_share
FROM (SELECT coalesce({nonblank_metadata_value("area")}, 'No especificado') AS area,
             coalesce({nonblank_metadata_value("channel")}, 'No especificado') AS channel, score
      FROM {LATEST} WHERE source_type = 'Csv')
GROUP BY area, channel
"""

CONSECUTIVE_FACT_KEYS = """
SELECT source_name, external_id, feedback_key, false AS is_new FROM feedback_fact
UNION ALL
SELECT source_name, external_id,
       (SELECT coalesce(max(feedback_key), 0) FROM feedback_fact)
           + row_number() OVER (ORDER BY source_name, external_id),
       true
FROM (SELECT source_name, external_id FROM staged_feedback EXCEPT SELECT source_name, external_id FROM feedback_fact)
"""

REVISIONS = f"""
WITH marked AS (
    SELECT *, (author_name, content, score)
              IS DISTINCT FROM lag((author_name, content, score)) OVER ({_RECORD_WINDOW}) AS starts
    FROM staged_feedback),
numbered AS (SELECT *, count(*) FILTER (starts) OVER ({_RECORD_WINDOW}) AS version_no FROM marked)
SELECT source_name, external_id, version_no, author_name, content, score, min(extracted_at) AS valid_from,
       lead(min(extracted_at)) OVER (PARTITION BY source_name, external_id ORDER BY version_no) AS valid_to,
       count(*) AS extractions
FROM numbered GROUP BY source_name, external_id, version_no, author_name, content, score
"""

COMPACTED_ROWS = f"""
WITH kept AS (
    SELECT *, (source_type, author_name, content, score, source_created_at, metadata) AS compared,
           row_number() OVER ({_RECORD_WINDOW}) AS place
    FROM staged_feedback QUALIFY compared IS DISTINCT FROM lead(compared) OVER ({_RECORD_WINDOW}))
SELECT staging_id, source_name, external_id, extracted_at, place - lag(place, 1, 0) OVER ({_RECORD_WINDOW}) AS stands_for
FROM kept
"""

DATE_DRIFT = f"""
SELECT source_name, external_id, first(event_date ORDER BY extracted_at, staging_id) AS first_date,
       last(event_date ORDER BY extracted_at, staging_id) AS latest_date,
       CAST(latest_date - first_date AS INTEGER) AS days_moved, count(DISTINCT event_date) AS distinct_dates,
       strftime(first_date, '%Y%m') <> strftime(latest_date, '%Y%m') AS changes_month
FROM {CONFORMED} GROUP BY source_name, external_id HAVING distinct_dates > 1
"""

MONTH_END_TOTALS = f"""
WITH states AS (
    SELECT month_start, source_name, score, min(extraction_month) OVER known = month_start AS is_new
    FROM (SELECT DISTINCT extraction_month AS month_start FROM {CONFORMED})
    JOIN {CONFORMED} ON extraction_month <= month_start
    WINDOW known AS (PARTITION BY month_start, source_name, external_id)
    QUALIFY row_number() OVER (known ORDER BY extracted_at DESC, staging_id DESC) = 1)
SELECT month_start, source_name, count(*) AS records, count(*) FILTER (is_new) AS new_records,
       count(score) AS scored_records, CAST(sum(score) AS DECIMAL(20,2)) AS score_sum, avg(score) AS mean_score
FROM states GROUP BY month_start, source_name
"""

BATCH_REPORT = f"""
SELECT source_name, batch_id, count(*) AS row_count, count(DISTINCT external_id) AS distinct_ids,
       count(*) FILTER (place = 1) AS new_rows, count(*) FILTER (place > 1 AND differs) AS changed_rows,
       count(*) FILTER (NOT differs) AS repeated_rows,
       min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at
FROM (SELECT *, row_number() OVER ({_RECORD_WINDOW}) AS place, (author_name, content, score, metadata)
                IS DISTINCT FROM lag((author_name, content, score, metadata)) OVER ({_RECORD_WINDOW}) AS differs
      FROM staged_feedback)
GROUP BY source_name, batch_id
"""

LATEST_BATCHES = """
SELECT staging_id, source_name, batch_id,
       row_number() OVER (PARTITION BY source_name, batch_id ORDER BY staging_id) AS batch_position,
       external_id, content, score, extracted_at
FROM staged_feedback
QUALIFY batch_id = first(batch_id) OVER (PARTITION BY source_name ORDER BY extracted_at DESC, staging_id DESC)
"""
