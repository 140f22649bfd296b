"""Data quality: pre-load profiling of a delivery and post-load audits of the model."""
