"""DataFrame -> DataFrame operators.  They compose with ``DataFrame.transform``."""
