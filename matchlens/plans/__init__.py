"""Jobs taking a session and a table folder: the entry points of the library."""
