WITH files AS (
    SELECT 'candle_rows' AS source, file_name, count(*) AS lines, list(line ORDER BY line) AS content
    FROM (SELECT file_name, to_json([ticker, per, date, time, open, high, low, close, vol])::VARCHAR AS line FROM candle_rows)
    GROUP BY file_name
    UNION ALL
    SELECT 'tick_rows' AS source, file_name, count(*) AS lines, list(line ORDER BY line) AS content
    FROM (SELECT file_name, to_json([ticker, per, date, time, last, vol])::VARCHAR AS line FROM tick_rows)
    GROUP BY file_name
), named AS (
    SELECT *, min(file_name) OVER (PARTITION BY source, content) AS first_file FROM files
)
SELECT source, file_name, first_file, lines FROM named WHERE file_name != first_file
