"""DataFrame operators over counts, metadata, results and models."""
