"""The metric layer: declared views over the silver tables and the queries they answer."""
