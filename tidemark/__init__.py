"""tidemark: model-driven ingestion and read-back of time-series tables on Spark.

Declare a table model once; the package uses it to create time-partitioned
Parquet tables, conform and append batch or streaming DataFrames, render
and load line-protocol text at scale, and read rows back as typed, nested
records.
"""

from tidemark.model import Field, ModelError, TableModel, table_name_for

__all__ = ["Field", "ModelError", "TableModel", "table_name_for"]
