"""DuckDB reference queries that give the expected results of the iterative analyses in tests."""

from voxmart.functions.sql import CONFORMED, nonblank_metadata_value

IDENTITY_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT author, translate({nonblank_metadata_value("contact")},
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM {CONFORMED} WHERE contact IS NOT NULL AND author <> 'Autor desconocido'),
reachable(author, other) AS (
    SELECT author, author FROM uses
    UNION
    SELECT reachable.author, there.author
    FROM reachable JOIN uses here ON here.author = other JOIN uses there ON there.contact = here.contact)
SELECT author AS author_name, min(other) AS group_name, count(*) AS group_size, contacts
FROM reachable JOIN (SELECT author, count(*) AS contacts FROM uses GROUP BY author) USING (author)
GROUP BY author, contacts
"""

NAME_VARIANTS = rf"""
SELECT author AS author_name, staging_rows, count(*) OVER alike AS variants,
       first(author) OVER (alike ORDER BY staging_rows DESC, author) AS usual_name
FROM (SELECT author, count(*) AS staging_rows FROM {CONFORMED} GROUP BY author)
WINDOW alike AS (PARTITION BY strip_accents(lower(trim(regexp_replace(author, '[\s\pZ]+', ' ', 'g')))))
QUALIFY variants > 1
"""

_ITERATION_CTES = ", ".join(
    f"""effects_{step} AS MATERIALIZED (
            SELECT product_key, sum(residual - bias) / (count(*) + 5) AS effect
            FROM scored JOIN biases_{step - 1} USING (author_key) GROUP BY product_key),
        biases_{step} AS MATERIALIZED (
            SELECT author_key, sum(residual - effect) / (count(*) + 5) AS bias
            FROM scored JOIN effects_{step} USING (product_key) GROUP BY author_key)"""
    for step in range(1, 11)
)

ADJUSTED_SCORES = f"""
WITH scored AS MATERIALIZED (
    SELECT author_key, product_key, product_name, score, avg(score) OVER () AS mean, score - mean AS residual
    FROM feedback_fact JOIN dim_product USING (product_key)
    WHERE score BETWEEN 1 AND 5 AND author_key IS NOT NULL),
biases_0 AS (SELECT DISTINCT author_key, 0 AS bias FROM scored),
{_ITERATION_CTES}
SELECT product_name, count(*) AS scored_count, avg(score) AS mean_score, any_value(mean + effect) AS adjusted_score
FROM scored JOIN effects_10 USING (product_key) GROUP BY product_name
"""
