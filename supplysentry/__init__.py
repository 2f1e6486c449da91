"""Clinical-trial drug-supply risk monitoring on Spark.

The package flags allocated lots that are close to expiry, predicts stock-outs
from recent patient visits, grades each risk by severity with a recommended
action, and publishes the results as an append-only findings table and a JSON
report, for one point in time or for a range of days.

Layout:

* ``functions`` -- ``Column`` helpers (date parsing, grading, message text).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``sources``   -- table and CSV readers, directory ingest.
* ``sinks``     -- findings table and payload writers.
* ``plans``     -- end-to-end jobs that read tables by path.
* ``streaming`` -- Structured Streaming versions of the detectors.
"""

from supplysentry.policy import Policy

__all__ = ["Policy"]
