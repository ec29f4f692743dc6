"""I/O for reading feeds and writing tables, exported sheets and small JSON documents."""
