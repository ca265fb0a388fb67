"""Data sources and sinks: input tables, topics, the landing zone and the warehouse."""
