"""Jobs that maintain persisted tables: loading, resuming, merging and refreshing."""
