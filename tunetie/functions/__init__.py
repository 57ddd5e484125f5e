"""Column expressions: cleaning rules, tokenisers, similarity measures and field splitting."""
