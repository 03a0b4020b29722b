"""Data sources: declared schemas, seed tables, extract files and landed lines."""
