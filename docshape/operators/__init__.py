"""DataFrame -> DataFrame operators.  Each takes column names as parameters and never collects
table data to the driver."""
