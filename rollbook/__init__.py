"""rollbook: an employee-directory analytics engine on Apache Spark.

Snapshots of an employee directory land as raw listing rows, web pages with an
embedded JSON array, JSON record lines or CSV lines. The package turns each
route into raw listing rows, quarantines what cannot be read, tracks which
snapshot is current from the manifests, cleans and deduplicates listings into
an employee dimension, and publishes headcount and KPI marts with data-quality
checks, in batch or with Structured Streaming.

Every job is a DataFrame plan: sources and sinks do the I/O, everything else
is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function.
"""

__version__ = "0.1.0"
