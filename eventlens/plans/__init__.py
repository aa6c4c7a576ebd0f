"""End-to-end jobs.  Each public job is a function of ``(spark, data_dir)`` returning a
DataFrame over the stored tables in ``data_dir``; the building blocks it is made of take
DataFrames so that they can be reused on any input."""
