"""Jobs: run settings, the one-shot loader, named job entry points, the command line."""
