-- Per pid on either side: sorted arrays of its order and product rows and their sizes.
WITH tagged AS (
  SELECT 'order' AS kind, pid, id, order_date, num, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS INTEGER) AS price
  FROM order_records
  UNION ALL
  SELECT 'product', pid, NULL, NULL, NULL, name, price FROM product_records)
SELECT pid,
  coalesce(list({'id': id, 'order_date': order_date, 'num': num}
    ORDER BY id ASC NULLS FIRST, order_date COLLATE "binary" ASC NULLS FIRST, num ASC NULLS FIRST)
    FILTER (WHERE kind = 'order'), []) AS orders,
  coalesce(list({'name': name, 'price': price}
    ORDER BY name COLLATE "binary" ASC NULLS FIRST, price ASC NULLS FIRST)
    FILTER (WHERE kind = 'product'), []) AS products,
  count(*) FILTER (WHERE kind = 'order') AS n_orders,
  count(*) FILTER (WHERE kind = 'product') AS n_products
FROM tagged GROUP BY pid
