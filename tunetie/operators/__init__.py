"""Domain-agnostic DataFrame operators: joins, scoring, grouping and graph algorithms."""
