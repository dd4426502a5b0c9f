"""Writers for results: Parquet (append, replace, partitioned), CSV batches
and atomic replacement of a keyed report."""
