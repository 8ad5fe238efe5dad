"""Row-level column expressions that compute one value per row from its input columns."""
