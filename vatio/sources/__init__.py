"""Readers and writers: tables, text files, archives, catalog tables, JDBC, range replies."""
