"""DataFrame operators: relational building blocks, nested data and checks."""
