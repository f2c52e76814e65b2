"""DuckDB reference queries used to test the reports."""

FLAT_FACTS = """
SELECT feedback_key, full_date, dim_source.source_name, source_type, author_name, product_name, score,
       left(content, 80) AS feedback
FROM feedback_fact
JOIN dim_date USING (date_key) JOIN dim_source USING (source_key)
JOIN dim_author USING (author_key) JOIN dim_product USING (product_key)
"""

EARLIEST_FACTS = f"""
SELECT *, CAST(row_number() OVER (ORDER BY full_date, feedback_key) AS INTEGER) AS sample_rank
FROM ({FLAT_FACTS}) QUALIFY sample_rank <= 25
"""

EXTRACTION_SUMMARY = """
SELECT dim_source.source_name, count(*) AS records,
       min(extracted) AS first_extraction, max(extracted) AS last_extraction
FROM feedback_fact
LEFT JOIN (SELECT source_name, external_id, max(extracted_at) AS extracted FROM staged_feedback GROUP BY ALL)
     USING (source_name, external_id)
JOIN dim_source USING (source_key)
GROUP BY source_key, dim_source.source_name
"""

CALENDAR_ROLLUP = """
SELECT CAST(4 - bit_count(grouping(dim_source.source_name, year_number, quarter_number, month_number)) AS INT) AS depth,
       dim_source.source_name, year_number, quarter_number, month_number, count(*) AS feedback_count,
       count(*) FILTER (is_weekend) AS weekend_count, weekend_count / feedback_count AS weekend_share,
       avg(score) AS mean_score
FROM feedback_fact JOIN dim_date USING (date_key) JOIN dim_source USING (source_key)
GROUP BY ROLLUP (dim_source.source_name, year_number, quarter_number, month_number)
HAVING count(*) > 0
"""

SCORE_DISTRIBUTION = """
SELECT source_name, score, count(*) AS feedback_count,
       CASE WHEN score IS NOT NULL THEN count(*) / sum(count(score)) OVER (PARTITION BY source_name) END AS share,
       CASE WHEN score IS NOT NULL THEN sum(count(score)) OVER (PARTITION BY source_name ORDER BY score)
                                        / sum(count(score)) OVER (PARTITION BY source_name) END AS cumulative_share,
       score BETWEEN 1 AND 5 AS in_usual_range
FROM feedback_fact GROUP BY source_name, score
"""

MONTHLY_SCORES = """
SELECT product_name, dim_source.source_name, year_number, month_number, count(*) AS feedback_count,
       count(score) AS scored_count, avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
       count(DISTINCT author_key) AS authors
FROM feedback_fact
JOIN dim_date USING (date_key) JOIN dim_source USING (source_key) JOIN dim_product USING (product_key)
GROUP BY ALL
"""

QUARTERLY_RANKING = """
WITH totals AS (
    SELECT year_number, quarter_number, product_name, count(*) AS scored_count,
           CAST(sum(score) * 100 AS BIGINT) AS hundredths
    FROM feedback_fact JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    WHERE score IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
means AS (
    SELECT *, CAST(sign(hundredths) * ((2 * abs(hundredths) + scored_count) // (2 * scored_count)) * 0.01
                   AS DECIMAL(5,2)) AS mean_score, unnest(['best', 'worst']) AS side
    FROM totals)
SELECT year_number, quarter_number, side,
       CAST(row_number() OVER (PARTITION BY year_number, quarter_number, side
            ORDER BY CASE side WHEN 'best' THEN -mean_score ELSE mean_score END, scored_count DESC, product_name)
            AS INTEGER) AS place,
       product_name, scored_count, mean_score
FROM means QUALIFY place <= 10
"""

SCORE_TREND = """
WITH scored AS (
    SELECT product_name, event_date, score FROM feedback_fact JOIN dim_product USING (product_key)
    WHERE score IS NOT NULL),
nearby AS (
    SELECT days.*, score, days.event_date - scored.event_date AS age
    FROM (SELECT DISTINCT product_name, event_date FROM scored) days
    JOIN scored ON scored.product_name = days.product_name
               AND scored.event_date BETWEEN days.event_date - 55 AND days.event_date)
SELECT product_name, event_date, count(*) FILTER (age = 0) AS day_count,
       count(*) FILTER (age < 28) AS recent_count, avg(score) FILTER (age < 28) AS recent_mean,
       count(*) FILTER (age >= 28) AS prior_count, avg(score) FILTER (age >= 28) AS prior_mean,
       coalesce(sum(score) FILTER (age < 28) * prior_count < sum(score) FILTER (age >= 28) * recent_count, false)
           AS is_falling
FROM nearby GROUP BY product_name, event_date
"""

AUTHOR_PROFILES = """
SELECT author_key, author_name, count(*) AS feedback_count, count(DISTINCT source_name) AS sources,
       count(DISTINCT product_key) AS products, count(DISTINCT event_date) AS active_days,
       min(event_date) AS first_date, max(event_date) AS last_date, avg(score) AS mean_score,
       last(score ORDER BY event_date, feedback_key) FILTER (score IS NOT NULL) AS last_score
FROM feedback_fact JOIN dim_author USING (author_key) GROUP BY author_key, author_name
"""
