"""Schema definitions, and readers and writers for tables, exports and reports."""
