-- Detail lines with the products that are known now in place of NULL NULL.
WITH lines AS (
  SELECT line_id, file_path, line_no, line FROM product_file_lines),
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
split AS (
  SELECT line_id, file_path, line, string_split(line, ' ') AS f FROM detail_file_lines),
keyed AS (
  SELECT *, CASE WHEN len(f) = 6 AND f[4] = 'NULL' AND f[5] = 'NULL' AND regexp_full_match(f[3], '[+-]?[0-9]+')
                 THEN TRY_CAST(f[3] AS INTEGER) END AS open_pid
  FROM split)
SELECT d.line_id, d.file_path,
  CASE WHEN k.pid IS NULL THEN d.line ELSE concat_ws(' ', f[1], f[2], f[3], k.name, k.price, f[6]) END AS line,
  CASE WHEN k.pid IS NOT NULL THEN 'filled' WHEN open_pid IS NOT NULL THEN 'open' ELSE 'kept' END AS status
FROM keyed d LEFT JOIN kept k ON d.open_pid = k.pid
