"""End-to-end jobs over the landing tables: build, publish, validate and refresh."""
