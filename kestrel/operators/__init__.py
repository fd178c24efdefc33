"""Table-level building blocks."""
