"""Reports on the star schema. Each reads a published warehouse snapshot or a directory of its tables."""
