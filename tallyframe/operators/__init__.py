"""DataFrame operators. Each takes a DataFrame first, so it works with ``DataFrame.transform``."""
