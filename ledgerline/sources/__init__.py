"""Reading and writing tables, export files and the versioned master store."""
