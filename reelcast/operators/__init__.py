"""Domain-agnostic DataFrame operators that keep per-task work bounded under data skew."""
