"""Analytical queries over the model: views, indicators, reports and their SQL interface."""
