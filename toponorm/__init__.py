"""Normalize messy place names in listing exports against canonical dictionaries, on Spark.

The package is organised by layer:

- ``sources``: declared schemas and readers for the input tables, payload and page
  parsing, and a small commit convention for the tables the jobs write.
- ``functions``: ``Column -> Column`` building blocks (text folding, code labels,
  the hashed-trigram encoder, HTML card extraction).
- ``operators``: ``DataFrame -> DataFrame`` steps (cleaning, dictionaries, nearest
  neighbour joins, crawl runs, version analysis).
- ``plans``: the user-level jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: the same jobs over listings read as a stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
