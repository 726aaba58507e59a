"""Inputs: declared schemas, Parquet and CSV readers, landing-line parsing."""
