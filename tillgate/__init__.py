"""PySpark visit, sales and tenant analytics for chains of spa and fitness clubs.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
all I/O. The jobs in ``plans``, ``streaming`` and ``models`` combine them.
"""

__version__ = "0.1.0"
