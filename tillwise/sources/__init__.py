"""Raw table readers and JSON payload parsers."""
