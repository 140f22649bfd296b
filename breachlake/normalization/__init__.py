"""Pure transformations between the wide sheet and the ten model tables, in both directions."""
