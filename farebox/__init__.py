"""farebox: batch and streaming jobs for metered taxi-trip records on Apache Spark.

The library lands monthly trip files into a Bronze layout, conforms the
differently shaped yellow and green feeds to one typed trip schema, applies
declarative quality rules, removes repeated trips (Silver), rolls trips up into
an hourly fact table that is checked against its table constraints before it is
written (Gold), maintains the zone dimension and a run ledger, and serves the
reads and reports built on top of them.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
operators; I/O happens only at the edges (``sources`` and ``sinks``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
