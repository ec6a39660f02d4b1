"""playmart: a Spark-native music-listening warehouse.

Loads raw activity logs and song catalogs, builds a star schema of plays
(``songplays`` fact with ``users``, ``songs``, ``artists`` and ``time``
dimensions), keeps changing records current, audits keys, and answers
listening questions -- all as DataFrame plans that Catalyst optimizes and
that scale out with the cluster.
"""

__version__ = "0.1.0"
