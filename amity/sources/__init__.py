"""Reading inputs and writing intermediate and final tables."""
