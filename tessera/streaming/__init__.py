"""The scene feed as a Structured Streaming upsert into a scene catalog table."""
