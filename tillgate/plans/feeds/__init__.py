"""Planning, execution and monitoring of daily API requests to the club servers."""
