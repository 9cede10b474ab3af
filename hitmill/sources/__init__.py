"""Readers for log files, archived logs and related tables."""
