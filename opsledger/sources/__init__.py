"""Typed scans of the operational tables, document and transcript readers, and sinks."""

from opsledger.sources.tables import SCHEMAS, read_table, table_path
