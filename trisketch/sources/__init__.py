"""Readers for text files, text streams and Parquet tables."""
