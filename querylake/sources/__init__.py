"""Readers: landed Parquet records, JSON-line landings, the history table, the list service."""
