"""Readers and writers: declared schemas for the raw tables, CSV stacking and stage tables."""

from groundtime.sources.tables import SCHEMAS, read_table, table_path
from groundtime.sources.stages import write_stage, read_stage, stage_exists

__all__ = ["SCHEMAS", "read_table", "table_path", "write_stage", "read_stage", "stage_exists"]
