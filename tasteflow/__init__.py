"""tasteflow: a Spark-native rating analytics and recommendation library.

The library takes a movie-rating service's exports (a star-rating fact table,
a Latin-1 catalogue file and a user-profile file) through raw, clean and
serving layers.  Every step is a ``DataFrame -> DataFrame`` operator built on
Spark SQL and MLlib, so each one runs distributed and lets Catalyst plan it.

Sub-packages:

* ``sources``    - parsing of delimited lines and files, catalog table I/O.
* ``functions``  - column expressions shared by operators.
* ``operators``  - cleaning, profiling, analytics, segmentation, evaluation,
                   id indexing, factor models, ranking and serving lookups.
* ``plans``      - the layer jobs (ingest, clean, gold, metrics) and named
                   queries over a folder of exports.
* ``streaming``  - incremental cleaning and running aggregates.
"""

__version__ = "0.1.0"
