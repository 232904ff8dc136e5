"""tillroll: a Spark-native retail sales warehouse.

Two sales feeds (an online shop and the in-store tills) arrive as monthly CSV
files.  The library stages them incrementally, conforms their geography,
normalises them into entities with stable surrogate keys and type-2 employee
history, publishes a star schema with a calendar and a month-partitioned sales
fact, and runs quality checks and business reports on top.  Everything is a
DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
