"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under the session's checkpoint directory.
"""
