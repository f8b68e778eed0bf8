"""Readers and writers: input tables, the portal, files, the table store and the Spark catalog."""
