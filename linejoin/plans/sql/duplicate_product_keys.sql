-- Pids with two or more product rows, distinct (name, price) pairs and the kept row.
WITH kept AS (
  SELECT pid, name, price FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM product_records)
  WHERE rn = 1),
stats AS (
  SELECT pid, count(*) AS n_rows, count(DISTINCT (name, price)) AS n_distinct
  FROM product_records GROUP BY pid HAVING count(*) >= 2)
SELECT s.pid, s.n_rows, s.n_distinct, k.name AS kept_name, k.price AS kept_price
FROM stats s JOIN kept k USING (pid)
