-- Gaps, padding, variety and the most common value of every text column of the staged feed.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (load_file, load_line) FROM sales_feed)
    ON COLUMNS(*) INTO NAME column_name VALUE value
), counted AS (
    SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name,
       CAST((SELECT count(*) FROM sales_feed) - sum(n) AS BIGINT) AS null_count,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty_count,
       CAST(coalesce(sum(n) FILTER (regexp_matches(value, '^\s|\s$')), 0) AS BIGINT) AS padded_count,
       count(*) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value,
       max(n) AS top_count,
       max(length(value)) AS longest
FROM counted
GROUP BY column_name
