"""Errors that callers may want to catch."""


class LoadRefused(Exception):
    """Raised when an atomic load fails input validation; no data is modified."""
