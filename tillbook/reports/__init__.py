"""Management reports: mart rollups, rankings and sketch-based sales estimates."""
