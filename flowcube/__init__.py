"""flowcube: intrusion analytics and time-series OLAP on network-flow records.

The package turns raw flow records into a clean flow table and a star-schema
warehouse, answers slice / dice / roll-up / drill-down / pivot questions over
it, replays the flows as a stream with running aggregates and alerts, and
trains, stores and evaluates the anomaly detector, attack classifier, attack
forecast and attack-signature rules.  Everything runs as Spark DataFrame jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value for Python workers.

    Grouped-map and mapInPandas steps then run on executors that do not
    have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
