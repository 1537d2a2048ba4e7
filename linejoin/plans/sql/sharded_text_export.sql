-- The left lookup written as pid mod 4 text shards: each line with its shard and place in the shard.
WITH kept AS (
  SELECT pid, name, price FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM product_records)
  WHERE rn = 1),
detail AS (
  SELECT o.id, o.order_date, o.pid, k.name, k.price, o.num, CAST(((o.pid % 4) + 4) % 4 AS INTEGER) AS shard
  FROM order_records o LEFT JOIN kept k ON o.pid = k.pid)
SELECT shard,
  row_number() OVER (
    PARTITION BY shard
    ORDER BY pid NULLS FIRST, id NULLS FIRST, order_date COLLATE "binary" NULLS FIRST,
      name COLLATE "binary" NULLS FIRST, price NULLS FIRST, num NULLS FIRST) AS pos,
  concat_ws(' ',
    coalesce(CAST(pid AS VARCHAR), 'NULL'), coalesce(CAST(id AS VARCHAR), 'NULL'),
    coalesce(order_date, 'NULL'), coalesce(name, 'NULL'),
    coalesce(CAST(price AS VARCHAR), 'NULL'), coalesce(CAST(num AS VARCHAR), 'NULL')) AS line
FROM detail
