"""Data profiling, statistics and dashboard roll-ups."""
