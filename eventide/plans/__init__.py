"""Jobs: each reads the stored tables under a root folder and returns a result.

``eventide.plans.batch`` holds the batch jobs over the log and the feed;
``eventide.plans.streams`` the Structured Streaming jobs.  Every job takes
``(spark, root)`` and returns a DataFrame, so it can be scheduled, tested or
timed the same way.
"""
