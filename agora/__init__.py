"""agora: marketplace activity analytics on Spark.

Marketplace events say that a user likes (``AIME``), wants to buy (``VOUT``) or
buys (``ACHAT``) a product that a seller offers. The library turns those events
into sliding-window action counts and into a user / seller / product graph with
degree centrality and activity KPIs, publishes graph snapshots, and analyses the
published snapshots. Every operator is a function from DataFrames to a
DataFrame built from native Spark expressions, so the same code runs on a
laptop and on a large cluster; the streaming layer reuses the batch operators.
"""

__version__ = "0.1.0"
