"""Quality filters trained on labeled documents and evaluated as native column expressions."""
