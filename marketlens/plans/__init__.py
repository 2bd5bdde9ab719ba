"""Report plans over the cleaned listing table, in DataFrame and SQL form."""
