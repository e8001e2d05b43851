-- Bulk tick lines typed: asset code, zone-less timestamp, price and volume.
SELECT ticker AS "assetCode",
         strptime(date || time, '%Y%m%d%H%M%S') AS datetime,
         CAST(trim(last) AS DOUBLE) AS price,
         CAST(trim(vol) AS DOUBLE) AS vol
  FROM tick_rows
