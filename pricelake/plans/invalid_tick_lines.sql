-- Bulk and feed tick lines with a malformed cell, naming the first bad field.
WITH lines AS (
  SELECT 'tick_rows' AS source, line_id, file_name, date, time, last, vol FROM tick_rows
  UNION ALL
  SELECT 'tick_feed' AS source, line_id, file_name, date, time, last, vol FROM tick_feed
), judged AS (
  SELECT source, line_id, file_name,
    CASE
      WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL THEN 'date'
      WHEN time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') THEN 'time'
      WHEN last IS NULL OR NOT regexp_full_match(last, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'last'
      WHEN vol IS NULL OR NOT regexp_full_match(vol, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'vol'
    END AS field
  FROM lines
)
SELECT source, line_id, file_name, field FROM judged WHERE field IS NOT NULL
