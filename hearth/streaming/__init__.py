"""Product-event ingestion (batch and Structured Streaming) and streaming KPIs."""
