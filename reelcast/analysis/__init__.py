"""Data profiling, descriptive statistics and dashboard tables for the films table."""
