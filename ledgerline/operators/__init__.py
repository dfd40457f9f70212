"""DataFrame-to-DataFrame operators: staging, sync, edits, worklists, checks."""
