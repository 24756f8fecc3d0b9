"""Named analytics jobs; each is a function of ``(spark, base_dir)`` returning a DataFrame."""
