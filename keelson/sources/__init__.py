"""Readers and writers for files, relational tables and catalogs, plus the keyed stores."""
