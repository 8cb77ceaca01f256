"""Readers and writers for warehouse tables, order files, result files and versioned tables."""
