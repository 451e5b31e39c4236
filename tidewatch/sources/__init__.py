"""Readers and writers: tables, typed loads, grid tiles, files and sinks."""
