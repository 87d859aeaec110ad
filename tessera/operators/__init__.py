"""DataFrame -> DataFrame operators. They take column names and know nothing of any test table."""
