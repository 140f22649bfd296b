"""Physical design: catalog tables, statistics, data layouts and measurements of their impact."""
