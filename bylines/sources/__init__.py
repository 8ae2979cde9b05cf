"""Read, validate and write collections."""
