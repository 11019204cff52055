"""Jobs that modify a store: saves, deletes, imports, exports and repairs."""
