"""Load raw batch files into the normalized model: staging, validation, merging and reloading."""
