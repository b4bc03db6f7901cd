"""Plan-level building blocks: size-checked joins, distributed row indexes, views."""
