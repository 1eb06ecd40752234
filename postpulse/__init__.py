"""postpulse: Spark-native analytics for streams and tables of short social posts.

The library ingests raw post records or line-framed text, applies a subscription
(language, tracked terms, bounding box), cleans and scores text against a lexicon,
tags posts by topic, and keeps running counts of hashtags, keywords and
label|topic keys with top-k leaderboards. Every operator is a function from
DataFrame to DataFrame, so the same code runs in batch and under Structured
Streaming.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
