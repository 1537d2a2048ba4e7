-- The mixed table ordered by numeric pid, products first, then their fields, with 1-based pos.
WITH tagged AS (
  SELECT 'order' AS kind, pid, id, order_date, num, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS INTEGER) AS price
  FROM order_records
  UNION ALL
  SELECT 'product', pid, NULL, NULL, NULL, name, price FROM product_records)
SELECT row_number() OVER (ORDER BY pid ASC NULLS FIRST, CASE WHEN kind = 'product' THEN 0 ELSE 1 END,
         name COLLATE "binary" ASC NULLS FIRST, price ASC NULLS FIRST, id ASC NULLS FIRST,
         order_date COLLATE "binary" ASC NULLS FIRST, num ASC NULLS FIRST) AS pos,
       kind, pid, id, order_date, num, name, price
FROM tagged
