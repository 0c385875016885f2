"""DataFrame → DataFrame steps of the shop jobs; each works on batch and, where
Spark allows, streaming DataFrames."""
