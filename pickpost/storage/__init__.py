"""Storage for job output: file system helpers, scratch tables, versioned tables and the cell store."""
