-- Every order paired with every product of identical pid text.
WITH lines AS (
  SELECT line_id, file_path, line_no, line FROM order_file_lines
  UNION ALL SELECT line_id, file_path, line_no, line FROM product_file_lines
  UNION ALL SELECT line_id, file_path, line_no, line FROM other_file_lines),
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
orders AS (
  SELECT line_id, f[1] AS id, f[2] AS order_date, f[3] AS pid, f[4] AS num
  FROM fields WHERE kind = 'order' AND well_formed),
products AS (
  SELECT line_id, f[1] AS pid, f[2] AS name, f[3] AS price
  FROM fields WHERE kind = 'product' AND well_formed),
pairs AS (
  SELECT o.id, o.order_date, o.pid, p.name, p.price, o.num
  FROM orders o JOIN products p ON o.pid = p.pid)
SELECT id, order_date, pid, name, price, num FROM pairs
