"""DataFrame-to-DataFrame operators. Each module documents how it partitions its work."""
