"""I/O for raw deliveries, typed tables, published outputs and scratch storage."""
