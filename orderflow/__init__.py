"""PySpark jobs for loading, validating, generating and analysing a grocery delivery shop's data."""
