"""Readers and parsers that turn raw tables and text lines into typed tables.

Each parser returns the accepted rows and, where lines can be malformed, a
quarantine table of ``(key, line, reason)`` for the rejected ones.
"""
