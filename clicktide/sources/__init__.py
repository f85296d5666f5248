"""Readers and writers for log folders, result tables and backups."""
