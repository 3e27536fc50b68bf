"""Sources: lake tables, landed CSV files and workbooks, object listings."""
