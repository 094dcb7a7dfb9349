"""Generic relational building blocks the warehouse jobs are made of."""
