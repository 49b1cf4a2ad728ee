"""Accounting logic as DataFrame transformations, independent of the storage layer."""
