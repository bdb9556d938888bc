"""Writers: files, catalog tables, relational tables and load strategies."""
