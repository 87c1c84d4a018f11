"""Generic DataFrame operators that Spark lacks, with no firm- or register-specific logic."""
