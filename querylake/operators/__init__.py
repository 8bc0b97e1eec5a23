"""DataFrame-to-DataFrame operators: filters, shaping, latest state, cursor, merge, reports."""
