"""Readers for the HR tables: Parquet folders and relational databases."""
