-- Order lines whose day lies before that of an earlier line of the same file.
WITH lines AS (
  SELECT line_id, file_path, line_no, line FROM order_file_lines),
tok AS (
  SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM lines),
ints AS (
  SELECT *, CAST(len(t) AS INTEGER) AS n_tokens,
    CASE WHEN regexp_full_match(t[1], '[+-]?[0-9]+') THEN TRY_CAST(t[1] AS INTEGER) END AS v1,
    CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN TRY_CAST(t[3] AS INTEGER) END AS v3,
    CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]+') THEN TRY_CAST(t[4] AS INTEGER) END AS v4
  FROM tok),
parsed AS (
  SELECT line_id, file_path, line_no, line, n_tokens,
    CASE WHEN n_tokens = 3 AND v1 IS NOT NULL AND v3 IS NOT NULL THEN 'product'
         WHEN n_tokens = 4 AND v1 IS NOT NULL AND v3 IS NOT NULL AND v4 IS NOT NULL THEN 'order' END AS kind,
    CASE WHEN n_tokens = 3 THEN t[1] WHEN n_tokens = 4 THEN t[3] END AS pid_text,
    CASE WHEN n_tokens = 3 THEN v1 WHEN n_tokens = 4 THEN v3 END AS pid,
    CASE WHEN n_tokens = 4 THEN v1 END AS id,
    CASE WHEN n_tokens = 4 THEN t[2] END AS order_date,
    CASE WHEN n_tokens = 4 THEN v4 END AS num,
    CASE WHEN n_tokens = 3 THEN t[2] END AS name,
    CASE WHEN n_tokens = 3 THEN v3 END AS price
  FROM ints),
orders AS (SELECT * FROM parsed WHERE kind = 'order'),
dated AS (
  SELECT line_id, file_path, line_no, CASE WHEN regexp_full_match(order_date, '[0-9]{4}([0-9]{4}|-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2})') AND order_date NOT LIKE '0000%'
       THEN TRY_CAST(regexp_replace(order_date, '^(....)[-/]?(..)[-/]?(..)$', '\1-\2-\3') AS DATE) END AS day
  FROM orders),
placed AS (
  SELECT *, max(day) OVER (PARTITION BY file_path ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM dated WHERE day IS NOT NULL)
SELECT line_id, file_path, line_no, day AS order_date, latest_before, CAST(latest_before - day AS INTEGER) AS days_late
FROM placed WHERE day < latest_before
