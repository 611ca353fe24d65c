"""eventide: customer activity event analytics on Apache Spark.

Raw JSON event bodies are validated, decoded and stamped with a time-based
UUID, kept in an event log, and summarised as total, per-type, per-batch,
running and sliding-window counts and per-customer histories.  Every job is
a DataFrame or Structured Streaming plan.

Entry points:

* ``eventide.plans.batch`` and ``eventide.plans.streams``: ready-to-run jobs
  taking ``(spark, root)``; ``python -m eventide JOB ROOT`` runs one.
* ``eventide.operators``: the DataFrame operators the jobs are built from.
* ``eventide.streaming.app``: the streaming application's building blocks.
* ``eventide.session.build_session``: a session with the recommended settings.
"""

from eventide import schemas

__version__ = "0.1.0"

__all__ = ["schemas", "__version__"]
