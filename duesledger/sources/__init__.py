"""Table schemas, readers and decoders of raw inputs."""
