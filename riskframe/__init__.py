"""Payment-fraud and message-spam analytics as PySpark jobs.

The package is layered, and each layer depends only on those listed before it:

* ``functions``: column expressions for timestamps, text and scalar values.
* ``sources``: readers and writers for Parquet, CSV and JDBC.
* ``operators``: reusable, skew-resistant ``DataFrame -> DataFrame`` transformations.
* ``plans`` and ``streaming``: the batch and streaming jobs.
"""

__version__ = "0.1.0"
