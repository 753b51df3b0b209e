"""Helper for counting the Spark jobs triggered by a block of code."""

import uuid
from contextlib import contextmanager


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs started within the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
