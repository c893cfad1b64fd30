"""Reading input tables and topics, landing Parquet tables and registering them."""
