"""matchlens: match analytics on Spark.

Flattens landed match documents into player, match and participant
tables, merges export batches, computes champion, player, regional and
time-based statistics, and audits the tables for duplicate keys and broken
links. Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
