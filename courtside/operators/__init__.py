"""DataFrame-to-DataFrame operators: the query logic of the package."""
