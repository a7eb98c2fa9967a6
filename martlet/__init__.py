"""Martlet: build and monitor data marts with plain PySpark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and table storage, ``streaming`` the streaming monitors and ``plans`` the runnable jobs.
"""

__version__ = "0.1.0"
