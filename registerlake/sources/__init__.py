"""Inputs and storage: the delivery-log reader, JSON file landing and the Parquet table store."""
