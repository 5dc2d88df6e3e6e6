"""Named DataFrame operators: cleaning, dimensions, quality checks, ranking."""
