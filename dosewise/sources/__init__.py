"""Readers: Parquet tables by name, and delimited text with declared schemas."""
from dosewise.sources.tables import (
    AREAS,
    BUYERS,
    COUNTY_POP,
    LOCATIONS,
    REPORTERS,
    SERIES,
    SHIPMENTS,
    STATE_POP,
    TABLES,
    read_table,
    table_path,
)

__all__ = [
    
    
    
    
    "AREAS", "BUYERS", "COUNTY_POP", "LOCATIONS", "REPORTERS", "SERIES",
    "SHIPMENTS", "STATE_POP", "TABLES", "read_table", "table_path",
]
