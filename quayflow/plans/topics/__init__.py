"""Raw topics: replay, decoding and health."""
