-- Order lines that the left and the inner join job turn into different output.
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
routed AS (
  SELECT *, CASE WHEN strpos(file_path, 'order') > 0 THEN 'order'
                 WHEN strpos(file_path, 'product') > 0 THEN 'product' END AS kind
  FROM lines),
split AS (
  SELECT *, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM routed WHERE kind IS NOT NULL AND line <> ''),
fields AS (
  SELECT *, CAST(len(f) AS INTEGER) AS n_fields,
    len(f) >= CASE WHEN kind = 'order' THEN 4 ELSE 3 END AS well_formed
  FROM split),
text_orders AS (
  SELECT line_id, f[1] AS id, f[2] AS order_date, f[3] AS pid, f[4] AS num
  FROM fields WHERE kind = 'order' AND well_formed),
text_products AS (
  SELECT line_id, f[1] AS pid, f[2] AS name, f[3] AS price
  FROM fields WHERE kind = 'product' AND well_formed),
left_lines AS (
  SELECT o.line_id, o.file_path, o.line_no,
    concat_ws(' ', o.id, o.order_date, o.pid, coalesce(k.name, 'NULL'), coalesce(CAST(k.price AS VARCHAR), 'NULL'), o.num) AS left_line
  FROM orders o LEFT JOIN kept k ON o.pid = k.pid WHERE o.id <> -1),
inner_lines AS (
  SELECT o.line_id, f.file_path, f.line_no, o.id || ' ' || concat_ws(' ', o.order_date, o.pid, p.name, p.price, o.num) AS inner_line
  FROM text_orders o JOIN fields f ON f.line_id = o.line_id AND f.kind = 'order' JOIN text_products p ON o.pid = p.pid),
counted AS (
  SELECT l.line_id, l.file_path, any_value(left_line) AS left_line, count(inner_line) AS n_inner,
    count(*) FILTER (WHERE inner_line = left_line) AS n_same
  FROM lines l LEFT JOIN left_lines USING (line_id, file_path, line_no) LEFT JOIN inner_lines USING (line_id, file_path, line_no)
  GROUP BY l.line_id, l.file_path, l.line_no)
SELECT line_id, file_path, left_line, n_inner, n_same FROM counted
WHERE NOT ((left_line IS NULL AND n_inner = 0) OR (n_inner = 1 AND n_same = 1))
