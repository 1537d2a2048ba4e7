-- Order lines of the order files paired with every product line of identical pid text.
WITH split AS (
  SELECT 'order' AS kind, CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END AS f
  FROM order_file_lines WHERE line <> ''
  UNION ALL
  SELECT 'product', CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END
  FROM product_file_lines WHERE line <> ''),
orders AS (SELECT f[1] AS id, f[2] AS order_date, f[3] AS pid, f[4] AS num FROM split WHERE kind = 'order' AND len(f) >= 4),
products AS (SELECT f[1] AS pid, f[2] AS name, f[3] AS price FROM split WHERE kind = 'product' AND len(f) >= 3)
SELECT o.id, o.order_date, o.pid, p.name, p.price, o.num FROM orders o JOIN products p ON o.pid = p.pid
