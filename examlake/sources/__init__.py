"""Readers and writers for storage objects, archives, text files, Parquet tables and exports."""
