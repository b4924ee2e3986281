"""Raw table schemas and readers, the landing folder, and warehouse loading."""
