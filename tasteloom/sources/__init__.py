"""Readers and writers: Parquet inputs, text files, versioned tables and stored models."""
