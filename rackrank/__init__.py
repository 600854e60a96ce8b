"""Two-stage product recommendation on Spark: candidate retrieval and ranking, with evaluation."""

__version__ = "0.1.0"
