"""Table-agnostic operators: cleaning, lookups, profiling, sketches, graphs."""
