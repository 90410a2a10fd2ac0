"""Readers and writers: typed input tables, staged tables and spreadsheet workbooks."""
