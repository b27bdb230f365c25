"""Jobs that read a folder of tables (or a database) and return a report."""
