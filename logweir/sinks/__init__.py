"""Persistent state: partitioned tables, atomically replaced tables and progress cursors."""
