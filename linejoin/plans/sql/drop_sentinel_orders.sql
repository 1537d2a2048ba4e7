-- Order rows whose id is not the sentinel -1.
SELECT id, order_date, pid, num FROM order_records WHERE id IS DISTINCT FROM -1
