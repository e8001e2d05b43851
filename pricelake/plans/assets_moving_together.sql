-- All pairs of assets whose daily closes in overlapping tick exports correlate by 0.9 or more.
WITH per_file AS (
  SELECT ticker, date, time, last, vol, count(*) AS copies FROM rolling_ticks GROUP BY file_name, ticker, date, time, last, vol
), kept AS (
  SELECT ticker, date, time, last, vol, unnest(range(max(copies))) AS copy FROM per_file
  GROUP BY ticker, date, time, last, vol
), judged AS (
  SELECT *, CASE
      WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL THEN 'date'
      WHEN time IS NULL OR NOT regexp_full_match(time, '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]') THEN 'time'
      WHEN last IS NULL OR NOT regexp_full_match(last, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'last'
      WHEN vol IS NULL OR NOT regexp_full_match(vol, '[ \t]*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t]*') THEN 'vol'
    END AS bad
  FROM kept
), typed AS (
  SELECT bad, CASE WHEN bad IS NULL THEN ticker END AS "assetCode",
         CASE WHEN bad IS NULL THEN strptime(date || time, '%Y%m%d%H%M%S') END AS datetime,
         CASE WHEN bad IS NULL THEN CAST(trim(last) AS DOUBLE) END AS price,
         CASE WHEN bad IS NULL THEN CAST(trim(vol) AS DOUBLE) END AS vol
  FROM judged
), medians AS (
  SELECT "assetCode", CAST(datetime AS DATE) AS day, quantile_disc(price, 0.5) AS median FROM typed
  WHERE "assetCode" IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
), trades AS (
  SELECT t."assetCode", datetime, price, vol, coalesce(bad,
           CASE WHEN NOT isnan(price) AND abs(price - median) > abs(median) / 10 THEN 'misprint' END) AS reason
  FROM typed t LEFT JOIN medians m ON t."assetCode" = m."assetCode" AND CAST(datetime AS DATE) = m.day
), closes AS (
  SELECT "assetCode", CAST(datetime AS DATE) AS day, last(price ORDER BY datetime, price) AS close
  FROM trades WHERE reason IS NULL AND "assetCode" IS NOT NULL AND NOT isnan(price) GROUP BY ALL
), changes AS (
  SELECT "assetCode", day, close / nullif(lag(close) OVER (PARTITION BY "assetCode" ORDER BY day), 0) - 1 AS change
  FROM closes
)
SELECT a."assetCode" AS asset_a, b."assetCode" AS asset_b, count(*) AS days, corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.day = b.day AND a."assetCode" < b."assetCode"
WHERE a.change IS NOT NULL AND b.change IS NOT NULL
GROUP BY ALL HAVING count(*) >= 20 AND corr(a.change, b.change) >= 0.9
