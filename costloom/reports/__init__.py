"""Management report tables, built from stored or freshly computed facts and indicators."""
