"""Complete jobs.  Every job takes ``(spark, base_dir)``, reads the input tables
stored under ``base_dir`` and returns its result as a DataFrame; jobs that keep
a table for later jobs write it below the shared folder first."""
