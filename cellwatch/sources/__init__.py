"""Reading, validating and storing the network tables."""

from cellwatch.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
