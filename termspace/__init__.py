"""termspace: bag-of-words indexing and TF-IDF document search on Spark DataFrames."""

__version__ = "0.1.0"
