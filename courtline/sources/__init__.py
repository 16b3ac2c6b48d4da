"""Readers and writers: raw tables, landed feed responses and dated snapshots."""
