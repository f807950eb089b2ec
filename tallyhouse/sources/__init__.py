"""I/O for raw tables, CSV inputs, stored tables, published views and scratch storage."""
