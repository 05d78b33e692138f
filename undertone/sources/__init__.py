"""Reading inputs, staging intermediate tables and writing results."""
