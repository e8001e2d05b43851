-- Bulk and feed candle lines with a malformed cell, naming the first bad field.
WITH lines AS (
  SELECT 'candle_rows' AS source, line_id, file_name, date, time, open, high, low, close, vol FROM candle_rows
  UNION ALL
  SELECT 'candle_feed' AS source, line_id, file_name, date, time, open, high, low, close, vol FROM candle_feed
), judged AS (
  SELECT source, line_id, file_name,
    CASE
      WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL THEN 'date'
      WHEN time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?') THEN 'time'
      WHEN open IS NULL OR NOT regexp_full_match(open, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'open'
      WHEN high IS NULL OR NOT regexp_full_match(high, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'high'
      WHEN low IS NULL OR NOT regexp_full_match(low, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'low'
      WHEN close IS NULL OR NOT regexp_full_match(close, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'close'
      WHEN vol IS NULL OR NOT regexp_full_match(vol, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'vol'
    END AS field
  FROM lines
)
SELECT source, line_id, file_name, field FROM judged WHERE field IS NOT NULL
