-- Every line with the name and stem of its file.
WITH lines AS (
  SELECT line_id, file_path FROM order_file_lines
  UNION ALL SELECT line_id, file_path FROM product_file_lines
  UNION ALL SELECT line_id, file_path FROM other_file_lines
  UNION ALL SELECT line_id, file_path FROM detail_file_lines),
named AS (SELECT line_id, file_path, regexp_extract(file_path, '[^/]*$') AS file_name FROM lines)
SELECT line_id, file_path, file_name, split_part(file_name, '.', 1) AS file_stem FROM named
