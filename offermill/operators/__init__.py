"""DataFrame transformations. Table and file I/O belongs in `sources` and `jobs`."""
