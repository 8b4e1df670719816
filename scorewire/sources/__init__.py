"""Message sources: the Kafka topic, a Parquet archive of it, and folders of envelope files."""
