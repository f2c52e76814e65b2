"""DuckDB reference queries for testing batch job output, assuming no constraint violations.

New surrogate keys, batch ids and durations are nondeterministic and are excluded.
"""

from voxmart.functions.sql import (
    CONFORMED,
    LATEST,
    TYPED_BACKLOG,
    nonblank_metadata_value,
)

_LOAD_TIME = "TIMESTAMPTZ '2026-08-01 00:00:00Z'"

REJECTED_STATEMENTS = """
SELECT statement_id, concat_ws(',',
           CASE WHEN bool_or(review_id IS NULL OR author_name IS NULL OR review_text IS NULL OR score IS NULL
                             OR created_at IS NULL OR product_name IS NULL) THEN 'null_value' END,
           CASE WHEN count(review_id) > count(DISTINCT review_id) THEN 'repeated_review' END,
           CASE WHEN min(score) < 1 OR max(score) > 5 THEN 'score_out_of_range' END) AS reason
FROM (SELECT DISTINCT * FROM review_changes)
GROUP BY statement_id HAVING reason <> ''
"""

UPSERTED_REVIEWS = f"""
SELECT review_id, author_name, review_text, score, created_at, product_name, statement_id AS last_statement_id
FROM (SELECT * FROM reviews
      UNION ALL BY NAME
      SELECT * FROM review_changes WHERE statement_id NOT IN (SELECT statement_id FROM ({REJECTED_STATEMENTS})))
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY statement_id DESC NULLS LAST) = 1
"""

STAGED_REVIEWS = """
SELECT review_id AS external_id, 'RelationalDatabase' AS source_type, 'PostgreSqlReviews' AS source_name,
       author_name, review_text AS content, score, created_at AS source_created_at,
       TIMESTAMPTZ '2026-08-02 00:00:00Z' AS extracted_at, product_name AS product,
       (SELECT count(*) FROM staged_feedback) + (SELECT count(*) FROM reviews) AS staging_rows
FROM reviews
"""

UPSERTED_DATES = f"""
WITH fresh AS (
    SELECT DISTINCT CAST(strftime(event_date, '%Y%m%d') AS BIGINT) AS date_key, event_date AS full_date,
           CAST(day(event_date) AS SMALLINT) AS day_number, CAST(month(event_date) AS SMALLINT) AS month_number,
           monthname(event_date) AS month_name, CAST(quarter(event_date) AS SMALLINT) AS quarter_number,
           CAST(year(event_date) AS SMALLINT) AS year_number,
           CAST(isodow(event_date) AS SMALLINT) AS day_of_week_number,
           dayname(event_date) AS day_name, isodow(event_date) > 5 AS is_weekend
    FROM {CONFORMED})
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM dim_date WHERE date_key NOT IN (SELECT date_key FROM fresh)
"""

UPSERTED_SOURCES = f"""
SELECT source_name, source_key AS kept_key, coalesce(staged.source_type, dim_source.source_type) AS source_type,
       coalesce(created_at, {_LOAD_TIME}) AS created_at
FROM dim_source FULL JOIN (SELECT DISTINCT source_name, source_type FROM staged_feedback) staged USING (source_name)
"""


def _upserted_names_sql(dimension: str) -> str:
    return f"""
SELECT {dimension}_name, {dimension}_key AS kept_key, coalesce(created_at, {_LOAD_TIME}) AS created_at,
       CASE WHEN is_staged THEN {_LOAD_TIME} ELSE updated_at END AS updated_at
FROM dim_{dimension}
FULL JOIN (SELECT DISTINCT {dimension} AS {dimension}_name, true AS is_staged FROM {CONFORMED}) USING ({dimension}_name)
"""


UPSERTED_AUTHORS = _upserted_names_sql("author")

UPSERTED_PRODUCTS = _upserted_names_sql("product")

RESOLVED_FACTS = f"""
SELECT source_name, external_id, content, score, event_date, date_key, source_key, author_key, product_key
FROM {LATEST}
JOIN dim_date ON full_date = event_date JOIN dim_source USING (source_name)
JOIN dim_author ON dim_author.author_name = author JOIN dim_product ON product_name = product
"""


def _staged_facts_sql(fact_table: str) -> str:
    return f"""
SELECT source_name, external_id, feedback_key AS kept_key, latest.content, latest.score, latest.event_date,
       {_LOAD_TIME} AS loaded_at, CAST(strftime(latest.event_date, '%Y%m%d') AS BIGINT) AS date_key, source_type,
       author AS author_name, product AS product_name
FROM {LATEST} latest LEFT JOIN {fact_table} USING (source_name, external_id)
"""


LOADED_FACTS = f"""
{_staged_facts_sql("feedback_fact")}
UNION ALL
SELECT fact.source_name, external_id, feedback_key, content, score, event_date, loaded_at, date_key, source_type,
       author_name, product_name
FROM (SELECT * FROM feedback_fact ANTI JOIN staged_feedback USING (source_name, external_id)) fact
LEFT JOIN ({UPSERTED_SOURCES}) ON kept_key = source_key
LEFT JOIN dim_author USING (author_key)
LEFT JOIN dim_product USING (product_key)
"""

UPGRADED_LEGACY_FACTS = f"""
{_staged_facts_sql("legacy_fact")}
UNION ALL
SELECT source_name, external_id, feedback_key, content, score, event_date, loaded_at, NULL, NULL, NULL, NULL
FROM legacy_fact ANTI JOIN staged_feedback USING (source_name, external_id)
"""

FIRST_LOAD_SIZES = f"""
SELECT count(DISTINCT event_date) AS date_rows, count(DISTINCT source_name) AS source_rows,
       count(DISTINCT author) AS author_rows, count(DISTINCT product) AS product_rows,
       count(DISTINCT (source_name, external_id)) AS fact_rows
FROM {CONFORMED}
"""

_SIZES_AROUND_LOAD = f"""(
    WITH staged AS ({FIRST_LOAD_SIZES})
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS stored,
           (SELECT count(*) FROM ({UPSERTED_DATES})) AS loaded, CAST(0 AS BIGINT) AS refreshed
    UNION ALL SELECT 'dim_source', (SELECT count(*) FROM dim_source), (SELECT count(*) FROM ({UPSERTED_SOURCES})), 0
    UNION ALL SELECT 'dim_author', (SELECT count(*) FROM dim_author), (SELECT count(*) FROM ({UPSERTED_AUTHORS})),
                     author_rows FROM staged
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM ({UPSERTED_PRODUCTS})),
                     product_rows FROM staged
    UNION ALL SELECT 'feedback_fact', (SELECT count(*) FROM feedback_fact), (SELECT count(*) FROM ({LOADED_FACTS})),
                     fact_rows FROM staged)"""

RELOAD_EFFECTS = f"""
SELECT table_name, loaded AS rows_after_first, loaded AS rows_after_second, CAST(0 AS BIGINT) AS rows_changed,
       refreshed AS rows_refreshed
FROM {_SIZES_AROUND_LOAD}
"""

RESTARTED_LOAD_SIZES = f"""
SELECT table_name, stored AS rows_before, stored AS rows_while_stopped, loaded AS rows_after,
       CAST(0 AS BIGINT) AS keys_changed
FROM {_SIZES_AROUND_LOAD}
"""

MONTHLY_LOADED_FACTS = f"""
SELECT source_name, external_id, content, score, event_date, author AS author_name, product AS product_name,
       (extraction_month + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS loaded_at,
       (first_month + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS author_created_at
FROM {LATEST} JOIN (SELECT author, min(extraction_month) AS first_month FROM {CONFORMED} GROUP BY author) USING (author)
"""

REVIEW_AND_DOCUMENT_FACTS = """
SELECT * REPLACE (coalesce(nullif(trim(author_name, ' '), ''), 'Autor desconocido') AS author_name,
                  coalesce(nullif(trim(product_name, ' '), ''), 'No especificado') AS product_name)
FROM (SELECT 'PostgreSqlReviews' AS source_name, review_id AS external_id, 'RelationalDatabase' AS source_type,
             review_text AS content, score, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
             author_name, product_name
      FROM reviews
      UNION ALL
      SELECT 'DocumentNotes', CAST(doc_id AS VARCHAR), 'Csv', coalesce(text, ''), NULL, DATE '2026-08-02', source, lang
      FROM documents)
"""

BACKFILLED_FACTS = f"""
SELECT survey_id AS external_id, comment AS content, typed_score AS score,
       CAST(typed_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       coalesce(nullif(participant, ''), 'Autor desconocido') AS author_name,
       coalesce(nullif(area, ''), 'No especificado') AS product_name,
       count(*) OVER (PARTITION BY survey_id) AS staged_rows
FROM {TYPED_BACKLOG}
WHERE typed_score IS NOT NULL AND typed_time IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY survey_id)
"""

LAST_QUERIED_REVIEWS = """
WITH batch AS (
    SELECT *, row_number() OVER (ORDER BY change_id) AS batch_position
    FROM review_changes WHERE COLUMNS(*) IS NOT NULL)
SELECT review_id AS external_id, review_text AS content, score,
       CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
       coalesce(nullif(trim(author_name, ' '), ''), 'Autor desconocido') AS author_name,
       coalesce(nullif(trim(product_name, ' '), ''), 'No especificado') AS product_name,
       count(*) OVER (PARTITION BY review_id) AS staged_rows, batch_position
FROM batch
QUALIFY batch_position = max(batch_position) OVER (PARTITION BY review_id)
"""

_CHANNEL = f"coalesce({nonblank_metadata_value('channel')}, 'No especificado')"

FACT_CHANNELS = f"""
SELECT source_name, external_id, kept_key, score, product_name, channel_name,
       (SELECT count(DISTINCT {_CHANNEL}) FROM staged_feedback) AS channel_rows
FROM ({LOADED_FACTS})
LEFT JOIN (SELECT source_name, external_id, {_CHANNEL} AS channel_name FROM {LATEST}) USING (source_name, external_id)
"""

REPAIRED_FACTS = """
SELECT feedback_key,
       coalesce(d.date_key, (SELECT min(date_key) FROM dim_date WHERE full_date = f.event_date),
                CAST(strftime(f.event_date, '%Y%m%d') AS BIGINT)) AS date_key,
       coalesce(s.source_key, (SELECT min(source_key) FROM dim_source WHERE source_name = f.source_name)) AS source_key,
       coalesce(author_name, 'Autor desconocido') AS author_name,
       coalesce(product_name, 'No especificado') AS product_name,
       CAST(4 - list_count([d.date_key, s.source_key, a.author_key, p.product_key]) AS INTEGER) AS broken_keys
FROM feedback_fact f
LEFT JOIN dim_date d ON d.date_key = f.date_key
LEFT JOIN dim_source s ON s.source_key = f.source_key
LEFT JOIN dim_author a ON a.author_key = f.author_key
LEFT JOIN dim_product p ON p.product_key = f.product_key
"""
