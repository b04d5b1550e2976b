"""Domain-agnostic DataFrame transformations that tolerate skewed keys."""
