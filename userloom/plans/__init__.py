"""End-to-end jobs: read a source, cleanse it, load or preview the result."""
