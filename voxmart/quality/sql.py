"""DuckDB reference queries used to test the data quality checks and audits."""

from voxmart.functions.sql import CONFORMED, LATEST, metadata_value

_REQUIRED = dict(
    review_changes="review_id author_name review_text score created_at product_name",
    survey_rows="score created_at",
    staged_feedback="staging_id batch_id record_id source_type source_name external_id author_name content"
    " source_created_at extracted_at metadata",
    feedback_fact="feedback_key source_name external_id content event_date loaded_at",
)

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count = 0 AS passed FROM {table}"""
    for table, columns in _REQUIRED.items()
    for column in columns.split()
)

OUT_OF_RANGE_SCORES = """
SELECT DISTINCT change_id, statement_id, review_id, score, CASE WHEN score < 1 THEN 'below' ELSE 'above' END AS side
FROM review_changes WHERE score < 1 OR score > 5
"""

_UNIQUE_KEYS = dict(
    reviews="review_id",
    review_changes="statement_id,review_id",
    staged_feedback="staging_id",
    dim_date="date_key full_date",
    dim_source="source_key source_name",
    dim_author="author_key author_name",
    dim_product="product_key product_name",
    feedback_fact="feedback_key source_name,external_id",
)

UNIQUE_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, count(*) AS distinct_keys,
               count(*) FILTER (copies > 1) AS repeated_keys,
               CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS surplus_rows, repeated_keys = 0 AS passed
        FROM (SELECT count(*) AS copies FROM {table}
              WHERE {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL GROUP BY {key})"""
    for table, keys in _UNIQUE_KEYS.items()
    for key in keys.split()
)

DUPLICATE_RECORDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, source_name, external_id, count(*) AS duplicate_count
        FROM {table} GROUP BY source_name, external_id HAVING count(*) > 1"""
    for table in ("staged_feedback", "feedback_fact")
)

_MEMBER_NAMES = dict(
    date="strftime(full_date, '%Y-%m-%d')",
    source="source_name",
    author="author_name",
    product="product_name",
)

DANGLING_KEYS = " UNION ALL ".join(
    f"""SELECT feedback_key, '{dimension}_key' AS key_column, {dimension}_key AS key_value
        FROM feedback_fact ANTI JOIN dim_{dimension} USING ({dimension}_key) WHERE {dimension}_key IS NOT NULL"""
    for dimension in _MEMBER_NAMES
)

UNUSED_MEMBERS = " UNION ALL ".join(
    f"""SELECT 'dim_{dimension}' AS table_name, {dimension}_key AS member_key, {name_expr} AS member_name
        FROM dim_{dimension} ANTI JOIN feedback_fact USING ({dimension}_key)"""
    for dimension, name_expr in _MEMBER_NAMES.items()
)

ORPHANS = """
SELECT feedback_key, fact.source_name, external_id,
       d.date_key IS NULL AS missing_date, s.source_key IS NULL AS missing_source,
       a.author_key IS NULL AS missing_author, p.product_key IS NULL AS missing_product,
       CAST(4 - list_count([fact.date_key, fact.source_key, fact.author_key, fact.product_key]) AS INTEGER) AS null_keys
FROM feedback_fact fact
LEFT JOIN dim_date d ON d.date_key = fact.date_key
LEFT JOIN dim_source s ON s.source_key = fact.source_key
LEFT JOIN dim_author a ON a.author_key = fact.author_key
LEFT JOIN dim_product p ON p.product_key = fact.product_key
WHERE missing_date OR missing_source OR missing_author OR missing_product
"""

AUDIT_MEASURES = f"""
SELECT 'dim_date' AS measure, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_source', count(*) FROM dim_source
UNION ALL SELECT 'dim_author', count(*) FROM dim_author
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'feedback_fact', count(*) FROM feedback_fact
UNION ALL SELECT 'orphan_facts', count(*) FROM ({ORPHANS})
UNION ALL SELECT 'duplicate_keys', count(*) FROM ({DUPLICATE_RECORDS}) WHERE table_name = 'feedback_fact'
"""

LOAD_PREVIEW = f"""
SELECT source_name, external_id,
       CASE WHEN feedback_key IS NULL THEN 'insert' WHEN staging_id IS NULL THEN 'untouched'
            WHEN differences = '' THEN 'refresh' ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN differences ELSE '' END AS changed_fields
FROM (SELECT source_name, external_id, feedback_key, latest.staging_id, concat_ws(',',
                 CASE WHEN author IS DISTINCT FROM dim_author.author_name THEN 'author' END,
                 CASE WHEN latest.content <> fact.content THEN 'content' END,
                 CASE WHEN latest.event_date <> fact.event_date THEN 'event_date' END,
                 CASE WHEN product IS DISTINCT FROM product_name THEN 'product' END,
                 CASE WHEN latest.score IS DISTINCT FROM fact.score THEN 'score' END) AS differences
      FROM feedback_fact fact
      LEFT JOIN dim_author USING (author_key)
      LEFT JOIN dim_product USING (product_key)
      FULL JOIN {LATEST} latest USING (source_name, external_id))
"""

REVIEW_MISMATCHES = f"""
SELECT coalesce(reviews.review_id, external_id) AS review_id,
       CASE WHEN external_id IS NULL THEN 'not_staged' WHEN reviews.review_id IS NULL THEN 'deleted_at_source'
            ELSE 'edited' END AS status,
       extracted_at AS last_extracted_at
FROM reviews
FULL JOIN (SELECT * FROM {LATEST} WHERE source_name = 'PostgreSqlReviews') staged ON external_id = reviews.review_id
WHERE reviews.author_name IS DISTINCT FROM staged.author_name OR review_text IS DISTINCT FROM content
   OR reviews.score IS DISTINCT FROM staged.score OR created_at IS DISTINCT FROM source_created_at
   OR product_name IS DISTINCT FROM {metadata_value("product")}
"""

MEMBER_COVERAGE = f"""
SELECT 'dim_date' AS table_name, CAST(event_date AS VARCHAR) AS member_name, count(*) AS staging_rows,
       date_key AS member_key
FROM {CONFORMED} LEFT JOIN dim_date ON full_date = event_date GROUP BY ALL
UNION ALL
SELECT 'dim_source', source_name, count(*), source_key
FROM staged_feedback LEFT JOIN dim_source USING (source_name) GROUP BY ALL
UNION ALL
SELECT 'dim_author', author, count(*), author_key
FROM {CONFORMED} LEFT JOIN dim_author ON dim_author.author_name = author GROUP BY ALL
UNION ALL
SELECT 'dim_product', product, count(*), product_key
FROM {CONFORMED} LEFT JOIN dim_product ON product_name = product GROUP BY ALL
"""
