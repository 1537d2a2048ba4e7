-- One product per pid: least name, then least price, nulls last.
SELECT pid, name, price FROM (
  SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
  FROM product_records)
WHERE rn = 1
