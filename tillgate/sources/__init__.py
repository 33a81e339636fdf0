"""I/O for table directories, the store, SQL databases and the club API."""
