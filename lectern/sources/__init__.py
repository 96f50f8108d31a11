"""Input table definitions, file formats and result storage."""
