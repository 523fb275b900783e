"""Readers: feed tables, CSV files, landed lines, JDBC and workbooks."""
