-- Products that stand in one order, how often, and how much more often than chance.
WITH kept AS (
  SELECT pid, name, price FROM (
    SELECT *, row_number() OVER (PARTITION BY pid ORDER BY name COLLATE "binary" ASC NULLS LAST, price ASC NULLS LAST) AS rn
    FROM product_records)
  WHERE rn = 1),
held AS (SELECT DISTINCT id, pid FROM order_records WHERE id <> -1 AND pid IS NOT NULL),
alone AS (SELECT pid, count(*) AS n FROM held GROUP BY pid),
pairs AS (
  SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS n_both
  FROM held a JOIN held b ON a.id = b.id AND a.pid < b.pid GROUP BY a.pid, b.pid)
SELECT pid_a, pid_b, ka.name AS name_a, kb.name AS name_b, n_both, a.n AS n_a, b.n AS n_b,
  n_both * CAST((SELECT count(DISTINCT id) FROM held) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN alone a ON a.pid = pid_a JOIN alone b ON b.pid = pid_b
LEFT JOIN kept ka ON ka.pid = pid_a LEFT JOIN kept kb ON kb.pid = pid_b
