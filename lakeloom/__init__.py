"""lakeloom: layered data-lake jobs on Spark.

Operators are plain ``DataFrame -> DataFrame`` functions (``lakeloom.operators``),
readers and writers live in ``lakeloom.sources`` and ``lakeloom.sinks``, scalar
column helpers in ``lakeloom.functions``, streaming ingestion in
``lakeloom.streaming``, and the jobs composed from them in ``lakeloom.plans``.
"""

__version__ = "0.1.0"
