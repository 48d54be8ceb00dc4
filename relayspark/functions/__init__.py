"""Column expressions: UTC time buckets, strict JSON typing, header maps."""
