"""Score customers and requests with trained models. Batch and streaming jobs share the same functions."""
