"""The date-partitioned history table: create, reset, upsert, evolve, compact."""
