-- Dated bulk ticks numbered in one ascending order of time (ties: asset code nulls first, then values).
WITH typed AS (
  SELECT ticker AS "assetCode",
         strptime(date || time, '%Y%m%d%H%M%S') AS datetime,
         CAST(trim(last) AS DOUBLE) AS price,
         CAST(trim(vol) AS DOUBLE) AS vol
  FROM tick_rows
), dated AS (
  SELECT *, CAST(datetime AS DATE) AS date FROM typed
)
SELECT *, row_number() OVER (ORDER BY datetime, "assetCode" NULLS FIRST, price, vol, date) AS pos
FROM dated
