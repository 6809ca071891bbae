"""DataFrame -> DataFrame operators. Column names are parameters with the usual defaults."""
