"""Input table sources: Parquet files, a catalog, a database or existing DataFrames."""

from forgelens.sources.base import (
    CatalogSource,
    FrameSource,
    MissingTable,
    ParquetSource,
    Source,
    SourceLike,
    open_source,
)
from forgelens.sources.schemas import MissingColumns

__all__ = [
    "CatalogSource",
    "FrameSource",
    "MissingColumns",
    "MissingTable",
    "ParquetSource",
    "Source",
    "SourceLike",
    "open_source",
]
