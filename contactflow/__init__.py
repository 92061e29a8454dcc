"""contactflow: Spark jobs that load and maintain contact and campaign data.

The library reads wide campaign files, cleans and deduplicates their records,
resolves names to dimension ids, unpivots free-form attributes and merges the
results into the contact, enrolment, attribute and campaign-country tables.
It also applies email corrections, resets call flags, verifies and decodes
signed webhook events (batch and Structured Streaming), provisions hashed
credentials and reports on the stored tables and the call log.

Every operator is a plain function from DataFrames or Columns to DataFrames
or Columns, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers that cannot
    import it (no shared install, no --py-files) still run its pandas UDFs."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
