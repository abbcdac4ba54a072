"""The jobs.  Each module holds DataFrame-to-DataFrame functions and a
``*_job(spark, tables_dir, ...)`` wrapper that reads the raw tables from a
folder, runs the plan and, where the result is served, publishes it."""
