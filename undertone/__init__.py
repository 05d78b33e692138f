"""Text preparation, topic modeling and sentiment classification of short posts on Spark."""

__version__ = "0.1.0"
