"""The warehouse's named jobs, each a composition of DataFrame operators."""
