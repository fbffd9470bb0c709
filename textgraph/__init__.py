"""Text and graph analytics as Spark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and writers),
``operators`` (DataFrame -> DataFrame building blocks), ``plans`` (end-to-end jobs over
a folder of tables) and ``streaming`` (jobs over arriving files).
"""

__version__ = "0.1.0"
