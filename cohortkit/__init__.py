"""Assembly of cancer-genomics studies from raw lab outputs, as Spark DataFrame jobs.

``cohortkit.jobs`` has one function per job taking ``(spark, tables_dir)``; the
``plans`` modules hold the same logic as DataFrame-to-DataFrame functions.
"""
