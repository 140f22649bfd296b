"""Analytics on the data model: rollups, sketches, entity linkage and ML predictions."""
