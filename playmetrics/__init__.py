"""playmetrics: Spark jobs that count music plays from message topics.

Play events and customer changes arrive as topic records (JSON or Avro);
customers also come as a database snapshot.  The jobs decode the topics,
enrich plays with the customer known at play time (or with the snapshot),
and count plays per title and time window, per country, and tokens per lyric
list, as batch DataFrames or Structured Streaming queries.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    """Ship this package's functions to Python workers by value.

    ``mapInArrow`` and ``applyInPandas`` callbacks live in this package; with
    by-value pickling the executors need no separate install of it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
