"""Sales import and export: point-of-sale text files, sorted text exports and relational tables."""
