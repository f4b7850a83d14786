"""equilens: equity market analytics as Spark DataFrame jobs.

The package turns raw price downloads and rendered company pages into clean
tables (daily bars, fundamentals summary, quarterly earnings, ownership), rolls
daily bars up into Sunday-start weekly bars and screens a whole market for
range-bound and breakout stocks.  Every operator is a plain
``DataFrame -> DataFrame`` or ``Column -> Column`` function; I/O lives in
``equilens.sources`` and end-to-end jobs in ``equilens.plans``.
"""

__version__ = "0.1.0"
