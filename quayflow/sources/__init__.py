"""Feed definitions and their Parquet and Kafka readers."""
