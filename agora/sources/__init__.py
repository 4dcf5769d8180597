"""Readers and writers: tables, landed JSON lines, stand-in events, snapshots."""
