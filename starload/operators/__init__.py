"""Domain-agnostic DataFrame operators: joins, merges, row numbering and graph algorithms."""
