"""Column-level helpers: time conversions, text normalisation, sizing checks."""
