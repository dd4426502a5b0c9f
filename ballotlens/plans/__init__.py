"""Named jobs. Each takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; jobs that write also take output paths."""
