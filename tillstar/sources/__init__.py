"""Reading raw inputs and writing stored tables."""
