"""Record linkage on Spark: link a song catalog to media platform assets without a shared key."""

__version__ = "0.1.0"
