"""The named shop queries.  Each takes a Spark session and the folder holding the
raw tables, and returns a DataFrame with the query's columns."""
