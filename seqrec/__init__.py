"""seqrec: sequence co-occurrence analytics and continuation on Spark.

From ordered collections (playlists of tracks), seqrec builds popularity-ranked
vocabularies, encodes sequences, computes a directed, distance-weighted
co-occurrence graph and continues partial sequences with ranked
recommendations. Every stage is a DataFrame -> DataFrame function; nothing is
collected to the driver.

Sub-packages:

* ``sources``   - readers for the playlist dump and the files the jobs exchange
* ``sinks``     - writers for dictionaries, sequences, graphs, queries, predictions
* ``functions`` - column expressions shared by the operators
* ``operators`` - vocabulary, sequences, graph, continuation, statistics
* ``plans``     - runnable jobs that compose the operators over a table folder
* ``streaming`` - incremental versions of the jobs for files arriving on a stream
"""

from seqrec.params import Params

__all__ = ["Params"]
