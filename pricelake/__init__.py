"""pricelake: a lambda-architecture market-data lake on Apache Spark.

Vendor CSV files of trade ticks and OHLCV candles are landed in a raw zone
(in bulk or by Structured Streaming), typed into Parquet tables partitioned by
asset and day, served as one-asset-one-day lookups, and turned into windowed
price-change features that train and score an MLlib random forest predicting
the next change in close.

Every job is a plain function over DataFrames with I/O at the edges: the
session, paths and table names are arguments.
"""

from pricelake.lake import Lake
from pricelake.sources.vendor import CANDLES, TICKS, VendorLayout

__all__ = ["CANDLES", "TICKS", "Lake", "VendorLayout"]
