"""Reports over invoice lines and flight records, shared by the named queries and the jobs."""
