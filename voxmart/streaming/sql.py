"""DuckDB reference queries for tests: the streaming jobs' expected output once all input is processed."""

from voxmart.functions.sql import CONFORMED, LATEST

# Excludes feedback_key, which cannot be derived from the input.
STREAMED_FACTS = f"""
SELECT source_name, external_id, content, score, event_date, CAST(strftime(event_date, '%Y%m%d') AS BIGINT) AS date_key,
       source_type, author AS author_name, product AS product_name
FROM {LATEST}
"""

CHANGED_REVIEWS = """
SELECT review_id, author_name, review_text, score, created_at, product_name, change_id AS last_change_id
FROM (SELECT * FROM reviews
      UNION ALL BY NAME
      SELECT * FROM review_changes WHERE COLUMNS(*) IS NOT NULL AND score BETWEEN 1 AND 5)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY change_id DESC NULLS LAST) = 1
"""

DAILY_VOLUME = f"""
SELECT source_name, event_date, count(*) AS staged_rows, count(score) AS scored_rows,
       count(*) FILTER (extracted_at > source_created_at + INTERVAL 168 HOUR) AS late_rows,
       count(*) FILTER (extracted_at < source_created_at) AS early_rows, max(extracted_at) AS last_extracted_at
FROM {CONFORMED} GROUP BY source_name, event_date
"""

PRODUCT_SCORES = f"""
SELECT product AS product_name, count(*) AS records, count(score) AS scored_records,
       CAST(sum(score) AS DECIMAL(20,2)) AS score_sum, avg(score) AS mean_score
FROM {LATEST} GROUP BY product
"""
