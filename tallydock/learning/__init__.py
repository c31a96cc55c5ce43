"""Models that are trained with aggregations, stored as tables and applied with joins."""
