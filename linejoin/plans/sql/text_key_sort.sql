-- Inner join rows ordered by the text of pid byte-wise, then the other columns, with 1-based pos.
WITH j AS (
  SELECT o.id, o.order_date, o.pid, p.name, p.price, o.num
  FROM order_records o JOIN product_records p ON o.pid = p.pid)
SELECT row_number() OVER (ORDER BY CAST(pid AS VARCHAR) COLLATE "binary" ASC NULLS FIRST, id ASC NULLS FIRST,
         order_date COLLATE "binary" ASC NULLS FIRST, name COLLATE "binary" ASC NULLS FIRST,
         price ASC NULLS FIRST, num ASC NULLS FIRST) AS pos,
       id, order_date, pid, name, price, num
FROM j
