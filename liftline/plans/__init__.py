"""End-to-end jobs. Each composes operators and models, and writes its results to a ``Store``."""
