"""Spark library for game-store catalogue ETL.

Extract fields from tables of stored HTML pages, clean raw game records,
assign keys, split them into related tables, check key integrity and publish
them to files, document collections and relational stores, in batch or as
streams.
"""

__version__ = "0.1.0"
