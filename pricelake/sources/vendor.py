"""The vendor's CSV layouts for trade ticks and OHLCV candles.

A vendor file is comma-separated text with one header line whose cells are the
bracketed column names below.  Every cell is kept as text in the raw zone; the
typed parse happens later (see :mod:`pricelake.operators.parse`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class VendorLayout:
    """One vendor entity: its raw columns, header and time format."""

    entity: str
    columns: tuple[str, ...]
    numbers: tuple[str, ...]
    typed_numbers: tuple[str, ...]

    @property
    def header(self) -> tuple[str, ...]:
        """Header cells as they appear in a vendor file: ``<TICKER>`` etc."""
        return tuple(f"<{c.upper()}>" for c in self.columns)

    @property
    def raw_schema(self) -> StructType:
        """All-string schema of a raw frame, lower-case names, vendor order."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def file_schema(self) -> StructType:
        """All-string schema named by the vendor header, as declared for streams."""
        return StructType([StructField(h, StringType(), True) for h in self.header])

    def from_file_columns(self, df: DataFrame) -> DataFrame:
        """Select the vendor columns of a frame read with header names, by name."""
        return df.select(*[F.col(f"`{h}`").alias(c) for h, c in zip(self.header, self.columns)])

    def to_file_columns(self, df: DataFrame) -> DataFrame:
        """Rename raw columns to header names, in vendor order, for writing."""
        return df.select(*[F.col(c).alias(h) for c, h in zip(self.columns, self.header)])

    def raw_columns(self) -> list[Column]:
        return [F.col(c) for c in self.columns]


# Tick file header: <TICKER>,<PER>,<DATE>,<TIME>,<LAST>,<VOL>
TICKS = VendorLayout(
    entity="ticks",
    columns=("ticker", "per", "date", "time", "last", "vol"),
    numbers=("last", "vol"),
    typed_numbers=("price", "vol"),
)

# Candle file header: <TICKER>,<PER>,<DATE>,<TIME>,<OPEN>,<HIGH>,<LOW>,<CLOSE>,<VOL>
CANDLES = VendorLayout(
    entity="candles",
    columns=("ticker", "per", "date", "time", "open", "high", "low", "close", "vol"),
    numbers=("open", "high", "low", "close", "vol"),
    typed_numbers=("open", "high", "low", "close", "vol"),
)

LAYOUTS = {TICKS.entity: TICKS, CANDLES.entity: CANDLES}
