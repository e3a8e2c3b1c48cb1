"""Streaming and incremental jobs over arriving purchase rows."""
