"""Platform-independent time-series operators that take and return DataFrames."""
