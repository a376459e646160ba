"""Table operators: reject routing, keyed upsert and basket building."""
