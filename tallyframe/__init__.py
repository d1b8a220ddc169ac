"""tallyframe: Spark jobs for sensor telemetry and birth-name statistics.

The library is a set of ``DataFrame -> DataFrame`` operators built from
Spark's built-in expressions, with sources and sinks at the edges:

* ``sources``    read log directories, name files and the live sensor feed
* ``functions``  column expressions that parse and format delimited text
* ``operators``  the analytics: ingest, aggregation, ranking, windows, sketches
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming jobs over the live feed
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python tasks (pandas UDFs, mapInPandas) receive this package's
    # functions by value, so executors need no installed copy of it.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
