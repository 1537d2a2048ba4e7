-- One row of counts for a left join run.
WITH lines AS (
  SELECT line_id, file_path, line_no, line FROM order_file_lines
  UNION ALL SELECT line_id, file_path, line_no, line FROM product_file_lines
  UNION ALL SELECT line_id, file_path, line_no, line FROM other_file_lines),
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
products AS (SELECT * FROM parsed WHERE kind = 'product'),
orders AS (SELECT * FROM parsed WHERE kind = 'order'),
kept AS (
  SELECT pid, name, price FROM (
    SELECT pid, name, price,
      row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary", price) AS rn
    FROM products)
  WHERE rn = 1),
detail AS (
  SELECT o.id, o.order_date, o.pid, k.name, k.price, o.num
  FROM orders o LEFT JOIN kept k ON o.pid = k.pid
  WHERE o.id <> -1)
SELECT
  (SELECT count(*) FROM parsed) AS n_lines,
  (SELECT count(*) FROM parsed WHERE kind IS NULL) AS n_malformed,
  (SELECT count(*) FROM products) AS n_products,
  (SELECT count(*) FROM orders) AS n_orders,
  (SELECT count(*) FROM orders WHERE id = -1) AS n_sentinel,
  (SELECT count(*) FROM detail WHERE name IS NOT NULL) AS n_matched,
  (SELECT count(*) FROM detail WHERE name IS NULL) AS n_unmatched,
  (SELECT count(*) FROM (SELECT pid FROM products GROUP BY pid HAVING count(*) >= 2)) AS n_dup_pids,
  (SELECT count(*) FROM parsed WHERE kind IS NULL) > 0 AS strict_fails
