"""Jobs of the warehouse, each a DataFrame plan over its input tables."""
