"""Column-level building blocks: text framing, tokens, cleaning, sentiment, payloads."""
