"""postpulse: social-post analytics as Spark DataFrame and Structured Streaming jobs.

The library tracks keywords in a feed of posts, ranks trending hashtags over
sliding windows, detects each post's language with character n-gram profiles,
scores sentiment from a word lexicon, and writes typed archives and
search-ready documents.  Every operator is a ``DataFrame -> DataFrame``
function, so the same code serves batch backfills and micro-batches.
"""

__version__ = "0.1.0"
