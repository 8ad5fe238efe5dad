"""Models that can be trained on DataFrames, saved to folders and used for batch inference."""
