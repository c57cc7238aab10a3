"""CSV readers and writers."""
